"""URL parsing and sort keys that place a domain next to its subdomains."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or ''."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``, or '' if absent."""
    return _extract_url_part(url, 2)


def host_key(host: Column) -> Column:
    """Turn ``www.example.com`` into ``com.example.www.``, which starts with its domains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def url_key(url: Column) -> Column:
    """Concatenate the host key, ``)``, path and query, ignoring the scheme and fragment."""
    return F.concat(
        host_key(extract_host(url)),
        F.lit(")"),
        extract_path(url),
        _extract_url_part(url, 3),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
