"""Column functions: each takes and returns a ``Column`` and stays inside whole-stage codegen."""

from vitrine.functions.nested import first_content, first_element, list_slots
from vitrine.functions.text import char_length, strip_apostrophes, truncate_text
from vitrine.functions.time import epoch_to_timestamp
from vitrine.functions.documents import to_item

__all__ = [
    "char_length", "epoch_to_timestamp", "first_content", "first_element",
    "list_slots", "strip_apostrophes", "to_item",
    "truncate_text",
]
