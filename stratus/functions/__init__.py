"""Column -> Column helpers. All are built-in Spark expressions except
``fold_key``, a small vectorised helper for Unicode normalisation."""

from stratus.functions.time import (epoch_to_text, utc_date, utc_text,
                                    stamp_to_timestamp)
from stratus.functions.units import kelvin_to_celsius
from stratus.functions.documents import (first_description, is_object, pretty_json,
                                         is_usable_response, has_keys,
                                         with_documents, text_value,
                                         number_value, types_ok)
from stratus.functions.naming import (snapshot_name, name_city, name_stamp,
                                      name_fetched_at, name_fetch_date,
                                      NAME_PATTERN)
from stratus.functions.text import fold_key, lower_key

__all__ = [
    "epoch_to_text", "utc_date", "utc_text", "stamp_to_timestamp",
    "kelvin_to_celsius", "first_description", "is_object",
    "pretty_json", "is_usable_response", "has_keys", "with_documents",
    "text_value", "number_value", "types_ok", "snapshot_name",
    "name_city", "name_stamp", "name_fetched_at", "name_fetch_date",
    "NAME_PATTERN", "fold_key", "lower_key",
]
