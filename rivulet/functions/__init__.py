"""Column-level building blocks: envelope decoding, JSON, time and text."""

from rivulet.functions.columns import (classify, decode_envelope, drop_columns,
                                       expand_struct, null_safe_equal, project,
                                       promote, sanitize_names, select_columns,
                                       tag)
from rivulet.functions.json import (is_json_object, parse_json, parse_payload,
                                    to_json_message)
from rivulet.functions.text import explode_tokens, tokenize
from rivulet.functions.time import (add_time_parts, from_epoch_millis,
                                    parse_instant, parse_timestamp, stamp)

__all__ = ["classify", "decode_envelope", "drop_columns", "expand_struct",
           "null_safe_equal", "project", "promote", "sanitize_names",
           "select_columns", "tag", "is_json_object", "parse_json",
           "parse_payload", "to_json_message",
           "explode_tokens", "tokenize", "add_time_parts", "from_epoch_millis",
           "parse_instant", "parse_timestamp", "stamp"]
