"""Photo tag decoding.

User tags and machine tags are URL-encoded, comma-separated lists.  Both fields
are decoded once as UTF-8 (``+`` is a space, invalid bytes become U+FFFD),
joined with one comma, and only then split, so an encoded comma (``%2C``)
separates tags.  A malformed escape such as ``%zz`` makes the decode null and
the photo gets no tags.  Nothing is trimmed, case-folded or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import empty_string_array, split_dropping_trailing


def decode_field(col: Column) -> Column:
    """URL-decode one field; null when the field holds a malformed escape."""
    return F.try_url_decode(F.coalesce(col, F.lit("")))


def photo_tags(user_tags: Column, machine_tags: Column) -> Column:
    """Array of a photo's tags; null when either field cannot be decoded.

    Two empty fields give ``[]``; an empty user field with machine tags gives a
    leading empty tag.
    """
    joined = F.concat(decode_field(user_tags), F.lit(","), decode_field(machine_tags))
    return split_dropping_trailing(joined, ",")


def machine_tag_list(machine_tags: Column) -> Column:
    """Array of a photo's decoded machine tags; empty field gives no tags."""
    decoded = decode_field(machine_tags)
    return F.when(decoded == "", empty_string_array()).otherwise(
        split_dropping_trailing(decoded, ",")
    )


def tag_namespace(tag: Column) -> Column:
    """Text before the first colon of a machine tag, or ``''`` without one."""
    return F.when(tag.contains(":"), F.substring_index(tag, ":", 1)).otherwise(F.lit(""))
