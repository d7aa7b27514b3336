"""A small hand-built farm, made up for the tests, whose report results are worked out by hand.

Report date 2025-03-10: the land-preparation cut-off is 2025-03-03, the calendar starts
2025-01-01. It covers each edge: the cut-off day, weeks 0 and 53, a week split by a month end,
competing groups in one cell, a NULL label, an empty and a missing crop, an orphan line, an
inactive line, a NULL action and repeated batches with flags 1, 0 and NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from furrow.sources.schemas import SCHEMAS
from furrow.sources.tables import FarmTables

D = dt.date
AS_OF = D(2025, 3, 10)

BLOCKS = [(1, "North"), (2, "South")]
PARTITIONS = [
    (10, 1, "A", Decimal("2.50")),
    (11, 1, "B", Decimal("2.50")),
    (12, 2, "A", Decimal("4.00")),
    (13, 2, None, Decimal("1.00")),
    (14, 2, "A", Decimal("3.00")),
]
CROPS = [
    (1, "Beans", "#00AA00", 1),
    (2, "Maize", "FFCC00", 1),
    (3, "Kale", None, 1),
    (4, "", "#123456", 1),
    (5, "Beans", "#006600", 1),
    (6, "Peas", "#0000FF", 1),
    (7, "Leek", "#AA00AA", 1),
]
CYCLES = [(100, 10, 1), (101, 11, 1), (102, 12, 2), (103, 12, 3), (104, 13, 4), (105, 14, 5), (106, 10, 6), (107, 10, 7)]
PROJECTIONS = [(1, 1, 2025, Decimal("10.00")), (2, 1, 2025, Decimal("12.00")), (3, 2, 2025, None)]
BATCHES = [(1, 100, 1), (2, 100, 1), (3, 102, 0), (4, 102, None), (5, 102, 1)]
# (event_id, start_date, action_type, total_yield, is_active)
LINES = [
    (100, D(2025, 3, 3), "PLANTING", None, 1),
    (101, D(2025, 3, 2), "PLANTING", None, 1),
    (100, D(2025, 5, 5), "HARVESTING", Decimal("10.50"), 1),
    (100, D(2025, 5, 11), "HARVESTING", Decimal("4.50"), 1),
    (101, D(2025, 5, 6), "HARVESTING", Decimal("7.00"), 1),
    (101, D(2025, 5, 12), "HARVESTING", None, 1),
    (102, D(2025, 4, 1), "PLANTING", None, 1),
    (102, D(2025, 7, 7), "HARVESTING", Decimal("20.00"), 1),
    (103, D(2025, 7, 8), "HARVESTING", Decimal("5.00"), 1),
    (103, D(2025, 8, 4), "UPROOTING", None, 1),
    (105, D(2025, 9, 1), "WEEDING", None, 1),
    (100, D(2025, 9, 30), "HARVESTING", Decimal("8.00"), 1),
    (100, D(2025, 10, 1), "HARVESTING", Decimal("2.00"), 1),
    (100, D(2025, 12, 30), "HARVESTING", Decimal("3.00"), 1),
    (101, D(2027, 1, 1), "PLANTING", None, 1),
    (104, D(2025, 6, 2), "PLANTING", None, 1),
    (999, D(2025, 6, 9), "PLANTING", None, 1),
    (106, D(2025, 4, 7), "NURSERY", None, 1),
    (107, D(2025, 4, 7), "PLANTING", None, 0),
    (100, D(2025, 4, 14), None, Decimal("1.00"), 1),
    (100, D(2024, 12, 31), "HARVESTING", Decimal("99.00"), 1),
]


def fixture_tables(spark, lines=None) -> FarmTables:
    """The hand-built farm as typed tables; ``lines`` replaces the line rows if given."""
    stamp = dt.datetime(2025, 1, 1, 8, 0)
    rows = lines if lines is not None else [(i + 1, *line, stamp, None) for i, line in enumerate(LINES)]
    data = {
        "event_lines": rows,
        "farm_events": [(*c, stamp) for c in CYCLES],
        "company_map": PARTITIONS,
        "farm_blocks": BLOCKS,
        "crops": CROPS,
        "crops_yield_project": [(*p, stamp) for p in PROJECTIONS],
        "land_prep_batches": [(*b, D(2025, 2, 20)) for b in BATCHES],
        "land_surveys": [],
    }
    return FarmTables(**{name: spark.createDataFrame(data[name], SCHEMAS[name]) for name in SCHEMAS})
