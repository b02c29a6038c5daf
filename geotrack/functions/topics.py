"""Message topics: user and device from ``owntracks/<user>/<device>[/...]``,
and message-bus subscription filters with ``+`` / ``#`` wildcards."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# First topic level of the canonical layout (matched ignoring ASCII case).
TOPIC_PREFIX = "owntracks"


def topic_user_device(topic: Column) -> tuple[Column, Column]:
    """(user, device) of a topic; ('', topic) outside the canonical layout.

    Split on every '/', empty parts kept. Canonical when there are at least
    three parts and the first equals the prefix ignoring ASCII case only.
    """
    parts = F.split(topic, "/", -1)
    canonical = (F.size(parts) >= 3) & F.get(parts, 0).rlike(rf"^(?i:{TOPIC_PREFIX})\z")
    user = F.when(canonical, F.get(parts, 1)).otherwise(F.lit(""))
    device = F.when(canonical, F.get(parts, 2)).otherwise(topic)
    return user, device


def topic_for(user: Column, device: Column) -> Column:
    """Synthesised topic of a log-tree file: ``owntracks/<user>/<device>``."""
    return F.concat_ws("/", F.lit(TOPIC_PREFIX), user, device)


def filter_regex(topic_filter: str) -> str:
    """Anchored regular expression equal to a bus subscription filter.

    '+' matches exactly one level (empty included); '#' as the last level
    matches the parent level itself and any number of further levels; other
    levels compare exactly, case-sensitive.
    """
    levels = topic_filter.split("/")
    out = []
    for i, level in enumerate(levels):
        last = i == len(levels) - 1
        if level == "#":
            if not last:
                raise ValueError(f"'#' must be the last level: {topic_filter!r}")
            return "^(?s)" + "".join(out) + ("(?:/.*)?" if out else ".*") + r"\z"
        if "#" in level or ("+" in level and level != "+"):
            raise ValueError(f"wildcards must fill a whole level: {topic_filter!r}")
        piece = "[^/]*" if level == "+" else re.escape(level)
        out.append(("/" if i else "") + piece)
    return "^(?s)" + "".join(out) + r"\z"


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Whether the topic matches a bus subscription filter."""
    return topic.rlike(filter_regex(topic_filter))
