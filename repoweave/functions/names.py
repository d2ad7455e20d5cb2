"""Column expressions for repository names (``owner/repo``) and developer logins."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    create_map,
    encode,
    lit,
    octet_length,
    shiftright,
    substring_index,
    translate,
    trim,
    try_element_at,
    when,
)

# Cache key prefix for each network kind, as listed in the status report.
CACHE_KEY_PREFIXES = {
    "repo": "RepoService_RepoNetwork_",
    "developer": "RepoService_DeveloperNetwork_",
}


def full_name(owner: Column | str, repo: Column | str) -> Column:
    """Return ``owner/repo``, or null if either part is null."""
    return concat(owner, lit("/"), repo)


def extract_owner(name: Column | str) -> Column:
    """Return the text before the first slash (possibly empty), or null if there is no slash."""
    return when(contains(name, lit("/")), substring_index(name, "/", 1))


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def utf16_length(name: Column | str) -> Column:
    """Return the length in UTF-16 code units. A surrogate pair, such as an emoji, counts as two."""
    return shiftright(octet_length(encode(name, "UTF-16BE")), 1)


def cache_key(kind: Column | str, seed: Column | str) -> Column:
    """Build the cache key that identifies a network in the status report."""
    prefixes = create_map(
        *(lit(text) for entry in CACHE_KEY_PREFIXES.items() for text in entry)
    )
    return concat(try_element_at(prefixes, kind), seed)
