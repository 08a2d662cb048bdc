"""Tests for parsing row images in the audit log. The malformed JSON is synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.harness import assert_same_rows

INVALID_JSON_IMAGES = (
    '{"id":2,"price":1}}] junk',
    '{"id":1,"price":1},"x":2',
    '{"id":4},{"seal":0}] junk',
    "{'id':5,'id':5}",
)
DUPLICATE_KEY_IMAGE = '{"id":9,"price":1,"id":3,"price":2}'
DUPLICATE_PRICE_IMAGE = '{"id":3,"price":4,"price":5}'


def test_ignores_invalid_json_images_and_uses_last_value_of_duplicate_keys(dataset_of):
    timestamp = datetime(2025, 5, 1)
    images = [
        (DUPLICATE_KEY_IMAGE, DUPLICATE_PRICE_IMAGE),
        *((text, text.replace("1}", "7}")) for text in INVALID_JSON_IMAGES),
    ]
    data = dataset_of(
        audit_log=[
            (seq, "tickets", "UPDATE", timestamp, "ann", *pair)
            for seq, pair in enumerate(images)
        ]
    )
    expected = {
        "tickets_as_of": (3, None, None, None, Decimal("2.00")),
        "audit_field_changes": (0, "tickets", 3, "ann", "price", "2.00", "5.00"),
        "audit_row_versions": (
            0,
            "tickets",
            3,
            1,
            timestamp,
            None,
            None,
            DUPLICATE_PRICE_IMAGE,
        ),
        "audit_reconciliation": ("tickets", 3, 1, 0, "MISSING"),
    }
    data.start(*expected)
    for job, row in expected.items():
        assert_same_rows(data.run(job), [row])
