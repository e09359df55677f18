"""Read branded lines for selected scan months with partition pruning.

The null-month partition is always read because its rows may belong to any month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import is_in_months, subtract_months
from tillroll.model import LINES, RECEIPTS, Table
from tillroll.plans.star import item_brands, join_lines
from tillroll.sources.tables import Tables


def branded_lines_in_months(tables: Tables, months: Sequence[date]) -> DataFrame:
    """Return all branded lines scanned in ``months``, given as first-of-month dates."""
    lines, receipts = (
        tables.read(table.name, [*months, None]) for table in (LINES, RECEIPTS)
    )
    receipts = receipts.filter(is_in_months("date_scanned", months))
    return join_lines(lines, item_brands(tables.items), receipts)


def recent_branded_lines(tables: Tables, num_months: int) -> DataFrame:
    """Return branded lines covering at least the last ``num_months`` calendar months.

    The range ends with the month of the latest branded line. Month partitions are checked from
    newest to oldest until one has a branded line. That month is a lower bound on the end of the
    range, so partitions before the corresponding start month can be pruned.
    """
    line_months = sorted(filter(None, tables.sections(LINES.name)), reverse=True)
    branded_months = (
        m for m in line_months if not branded_lines_in_months(tables, [m]).isEmpty()
    )
    cutoff = subtract_months(next(branded_months, None), num_months - 1) or date.min

    def read_recent(table: Table) -> DataFrame:
        partitions = tables.sections(table.name)
        return tables.read(
            table.name, [m for m in partitions if (m or cutoff) >= cutoff]
        )

    dated_receipts = read_recent(RECEIPTS).filter(F.isnotnull("date_scanned"))
    return join_lines(read_recent(LINES), item_brands(tables.items), dated_receipts)
