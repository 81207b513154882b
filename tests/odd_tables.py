"""Generate synthetic versions of the standard tables with duplicates and edge-case values.

Timestamps fall on a coarse grid with up to a microsecond of jitter, producing ties and exact hits
on window boundaries. The data is skewed: user 1 accounts for a third of all rows. The malformed
timestamps in the event feed are intentional.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from lapsewise.queries.preparation_sql import FEATURES
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    NAN,
    SNAPSHOTS_SCHEMA,
    write_rows,
)

START = datetime(2024, 12, 1, tzinfo=UTC)
NEAR_EPOCH_TIMES = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
]
DST_GAP_TIME = datetime(2025, 3, 9, 0, 30)

EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "   ",
    "n/a",
    "2025-02-30",
    "2025-03-09T24:00:00",
    "2025-03-09T00:30:00",
    "2025-03-09 10:00",
    "2025-03-09T10:00:00.1234567",
    "2025-03-09T10:00:00+23:30",
    "2025-03-09Z",
    "2025-03-09\n",
    "\t2025-03-09",
    "２０２５－０３－０９",
    "1677-12-31T23:00:00-02:00",
    "2262-01-01",
    "0",
    "-5",
    "999999999999",
    "1000000000001",
    "17145216000000000000000",
    "clock error " * 500,
]
INTEGER_FEATURE_PREFIXES = (
    "num_",
    "has_app",
    "schema_version",
    "tax_class",
    "account_closed",
    "reminder",
)


class RandomValueGenerator(random.Random):
    def user(self) -> int:
        return 1 if self.random() < 1 / 3 else 1 + int(self.paretovariate(0.4)) % 90

    def time(self) -> datetime:
        return START + timedelta(
            days=self.randrange(200),
            hours=self.choice([0, 0, 0, 12, 23]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def odd_time(self) -> datetime | None:
        return (
            self.choice([None, None, *NEAR_EPOCH_TIMES])
            if self.random() < 0.06
            else self.time()
        )

    def wall_time(self) -> datetime | None:
        naive_ts = self.time().replace(tzinfo=None)
        return self.choice([None, DST_GAP_TIME, *[naive_ts] * 18])

    def amount(self) -> float | None:
        """Return null, NaN or a multiple of 0.25, so float sums are exact and order-independent."""
        base_amount = self.randrange(1, 800) / 4
        return self.choice(
            [None, NAN, 0.0, -base_amount, 39.5, 39.5, *[base_amount] * 10]
        )

    def or_null(self, value):
        return None if self.random() < 0.05 else value


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = RandomValueGenerator(seed)

    def write(table_name: str, schema: str, rows: list, repeat: bool = True) -> None:
        rows = rows + rng.choices(rows, k=len(rows) // 10 if repeat else 0)
        rng.shuffle(rows)
        write_rows(output_dir / f"{table_name}.parquet", schema, rows)

    flag_values = [1, 1, 1, 1, 0, 0, None, 2, -1]
    activity_rows = [
        (
            rng.user(),
            rng.odd_time(),
            rng.choice(flag_values),
            rng.amount(),
            rng.odd_time(),
        )
        for _ in range(1500)
    ]
    activity_rows += [(1, START + timedelta(days=150), 1, 8.5, None)] * 200
    activity_rows += [
        (500, None, 1, 5.0, None),
        (501, START, 0, None, None),
        (502, START, 1, 2.0**40, None),
    ]
    write("activity_log", f"{EVENTS_SCHEMA}, received_ts timestamp", activity_rows)

    anchor_rows = [(rng.user(), rng.odd_time()) for _ in range(400)]
    write("entity_anchors", ANCHORS_SCHEMA, [*anchor_rows, (999, START), (998, None)])

    feed_rows = [
        (rng.user(), _random_time_string(rng), "order", rng.amount())
        for _ in range(300)
    ]
    feed_rows += [(7, raw_ts, None, 1.0) for raw_ts in EDGE_CASE_TIME_STRINGS]
    write(
        "event_feed",
        "user_id long, ts string, event_type string, order_value double",
        feed_rows,
    )

    snapshot_rows = [
        (
            rng.user(),
            rng.odd_time(),
            rng.choice([None, NAN, 1.0, 2.0]),
            rng.amount(),
            rng.odd_time(),
        )
        for _ in range(600)
    ]
    write("stat_snapshots", SNAPSHOTS_SCHEMA, snapshot_rows)
    write(
        "stat_exports",
        "user_id long, event_ts long, orders_30d int, avg_order_value float,"
        " last_order_ts timestamp_ntz",
        [
            (
                rng.user(),
                _random_epoch(rng),
                rng.choice([None, 1, 2]),
                rng.amount(),
                rng.wall_time(),
            )
            for _ in range(300)
        ],
    )

    feature_fields = [
        f"{name} {'long' if name.startswith(INTEGER_FEATURE_PREFIXES) else 'double'}"
        for name in FEATURES
    ]
    write(
        "churn_examples",
        "user_id long, event_timestamp timestamp, last_order_ts timestamp,"
        f" {', '.join(feature_fields)}, agent_note string, label long",
        [_random_example_row(rng, user_id) for user_id in range(603)],
        repeat=False,
    )
    write(
        "score_log",
        "score_id long, user_id long, scored_ts timestamp, model_name string, score double,"
        " label long",
        [
            (score_id, rng.user(), rng.odd_time(), *_random_score_row(rng))
            for score_id in range(1800)
        ],
        repeat=False,
    )
    feature_names = [
        "tenure_days",
        "Has_App",
        "label",
        "agent_note",
        "orders_30d",
        "visit_trend",
        "legacy_rank",
    ]
    feature_list_rows = [
        (name, 1 + index // 2) for index, name in enumerate(feature_names)
    ]
    write(
        "feature_list",
        "feature_name string, list_order long",
        feature_list_rows,
        repeat=False,
    )

    def generate_fact_rows(categories: list) -> list:
        return [
            (
                row_id,
                rng.or_null(rng.user()),
                rng.choice(categories),
                rng.amount(),
                rng.wall_time(),
            )
            for row_id in range(400)
        ]

    write(
        "orders",
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz",
        generate_fact_rows(["F", "O", "P", "p", "P ", None]),
        repeat=False,
    )
    write(
        "events",
        "event_id long, user_id long, event_type string, value double, ts timestamp_ntz",
        generate_fact_rows(
            ["purchase", "purchase", "Purchase", "purchase ", "view", None]
        ),
    )


def _random_time_string(rng: RandomValueGenerator) -> str:
    ts = rng.time()
    naive_iso = ts.replace(tzinfo=None).isoformat(rng.choice("T "))
    tz_offset = rng.choice(["", "Z", "+05:30", "-03:00"])
    candidates = [
        naive_iso + tz_offset,
        f" {naive_iso}{tz_offset}  ",
        str(ts.date()),
        str(_random_epoch(rng)),
    ]
    return rng.choice(candidates)


def _random_epoch(rng: RandomValueGenerator) -> int | None:
    seconds = round(rng.time().timestamp())
    return rng.choice(
        [None, 0, -86_400, 10**12, seconds * 10**9, *[seconds, seconds * 1000] * 10]
    )


def _random_example_row(rng: RandomValueGenerator, user_id: int) -> tuple:
    label = int(rng.random() < 0.4)
    order_count = float(rng.randrange(3) if label else rng.randrange(1, 7))
    feature_overrides = {
        "orders_30d": rng.or_null(order_count),
        "visit_trend": rng.choice([None, NAN, *[round(rng.gauss(-label, 1), 2)] * 6]),
        "num_chargebacks": int(rng.random() < 0.004),
        "num_gift_orders": int(rng.random() < 0.07),
        "fx_residue": rng.choice([-2e-7, 0.0, 1e-7]),
        "legacy_rank": rng.choice([None, NAN]),
        "schema_version": 3,
        "tax_class": rng.or_null(7),
        "account_closed": label,
        "reminder_stage": rng.choice([2, 3, 3, 3, 99]) if label else rng.randrange(2),
        "winback_offer": rng.choice([None, round(rng.gauss(10 * label, 2), 2)]),
        "credit_balance": 4.5 if user_id == 0 else None,
    }
    feature_values = [
        feature_overrides.get(
            name,
            (
                rng.or_null(rng.randrange(11))
                if name.startswith(INTEGER_FEATURE_PREFIXES)
                else rng.amount()
            ),
        )
        for name in FEATURES
    ]
    agent_note = rng.choice([None, None, None, "", "call", "Call", "call "])
    return (user_id, rng.odd_time(), rng.odd_time(), *feature_values, agent_note, label)


def _random_score_row(rng: RandomValueGenerator) -> tuple:
    probability = rng.random()
    label = rng.or_null(int(rng.random() < probability))
    return rng.choice(
        [
            *[("trees", rng.choice([None, NAN, *[probability**2] * 30]), label)] * 8,
            ("Trees", probability * 1.6 - 0.3, label),
            ("rules", round(probability, 1), label),
            ("one_class", probability / 3, 0),
            ("constant", 0.5, label),
            ("separable", probability, int(probability > 0.5)),
            ("unlabelled", probability, None),
        ]
    )
