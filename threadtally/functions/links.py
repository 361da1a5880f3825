"""Link extraction from the HTML of posts and replies."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINK_PREFIX = 'href="http'
# Capture the host in a lookahead so that the match cannot consume the start of the next link.
_LINK_PATTERN = _LINK_PREFIX + r"s?://(?=([A-Za-z0-9.-]+))"


def extract_link_hosts(html: Column | str) -> Column:
    """Return the lowercase hosts of all absolute HTTP(S) links, including duplicates.

    Most texts have no links, so they skip the regex and return null.
    """
    hosts = F.regexp_extract_all(html, F.lit(_LINK_PATTERN), 1)
    lowercase_hosts = F.transform(
        hosts, lambda host: F.translate(host, ascii_uppercase, ascii_lowercase)
    )
    return F.when(F.contains(html, F.lit(_LINK_PREFIX)), lowercase_hosts)
