"""Jobs: each public function of (spark, data_dir) reads the named tables under
``data_dir`` and returns the job's result as a DataFrame.  The DataFrame
building blocks they compose are exported next to them so other pipelines can
reuse them on any source (a topic, a landed folder, a stream)."""
