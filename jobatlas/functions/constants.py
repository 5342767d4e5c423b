"""Array and map literals for lookups."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal from JSON. ``F.lit`` would make several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
