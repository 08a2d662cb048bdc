"""A minimal test dataset whose expected results can be computed by hand. All people and places are fictional.

Covers these edge cases: duplicate airport and airline names, a flight with a null plane ID, a flight with a
null departure airport ID, a duplicate flight number, a flight at capacity with a double-booked seat, and a
ticket with a null flight ID.
"""

from datetime import datetime
from decimal import Decimal

TINY_TABLES = {
    "airports": [
        (1, "Alpha", "Aton", "X"),
        (2, "Beta", "Bton", "X"),
        (3, "Gamma", "Cton", "Y"),
        (4, "Gamma", "Dton", "Y"),
        (5, "Idle", "Eton", "Y"),
    ],
    "airlines": [(1, "Air One"), (2, "Two, Ltd"), (3, "Air One")],
    "planes": [(1, "Model-1", "Maker", 2, 2000), (2, "Model-2", "Maker", 3, 9000)],
    "flights": [
        (1, 1, "FL-0001", 1, 1, 2, datetime(2025, 1, 1, 8), datetime(2025, 1, 1, 10)),
        (2, 2, "FL-0002", 1, 2, 1, datetime(2025, 1, 1, 6), datetime(2025, 1, 1, 7)),
        (3, 2, "FL-0003", 1, 1, 3),
        (4, None, "FL-0004", 3, 1, 2),
        (5, 2, "FL-0001", 3, 3, 3),
        (6, 1, "FL-0006", 3, None, 4),
        (7, 1, "FL-0007", 2, 2, 4),
    ],
    "passengers": [
        (1, "Ana", "Novák", "a@example.org"),
        (2, "Bo", "Lind", "A@example.org"),
        (3, "Cy", "Moss", "c@example.org"),
    ],
    "tickets": [
        (1, 1, 1, "1A", Decimal("100.00")),
        (2, 1, 2, "1A", Decimal("120.50")),
        (3, 2, 1, "1A", Decimal("80.00")),
        (7, 4, 1, "2B", Decimal("60.00")),
        (9, None, 2, "3C", Decimal("50.00")),
    ],
    "baggage": [(1, 1, Decimal("20.50"))],
}
