"""Load all sources that a registry file lists into the canonical tables.

The file (YAML or JSON) names sources under ``sources``.  Each has a ``target``
(customers, transactions or products) and either a ``path``, with an optional
``format``, or the ``url`` of a paged service with the options of ``read_rest``.
``map`` names source columns and the fields they feed; without it columns are
matched by name.  Values may hold ``${NAME}`` or ``${NAME:-default}``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import to_integer, to_number

log = logging.getLogger(__name__)


@dataclass
class Consolidated:
    """United tables by target, figures per source and field, and what was found wrong with the tables."""

    tables: dict[str, DataFrame]
    fields: DataFrame
    findings: DataFrame
