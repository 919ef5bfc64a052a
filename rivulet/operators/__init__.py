"""DataFrame -> DataFrame operators: dedupe, aggregates, joins, windows,
skew-tolerant ordered scans, schema evolution, keyed upserts and codecs."""
