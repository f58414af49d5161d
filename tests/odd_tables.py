"""Small synthetic test tables covering the data quality issues allowed in real deliveries.

The data is skewed so that one customer has a third of each table's rows, and it includes boundary
values for the rules.
"""

import csv
import datetime
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources import schemas

NAN = float("nan")
HOT_CUSTOMER_ID = 7

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SCHEMAS = {
    "labelled_customers": schemas.LABELLED_CUSTOMERS_SCHEMA,
    "scoring_customers": schemas.SCORING_CUSTOMERS_SCHEMA,
    "holdout_scores": schemas.HOLDOUT_SCORES_SCHEMA,
    "prediction_feed": schemas.PREDICTION_FEED_SCHEMA,
    "published_predictions": f"line_no bigint, {schemas.PREDICTIONS_SCHEMA}",
    "delivery_lines": "line_id bigint, file_name string, file_kind string, line_no bigint, "
    "line_text string",
    "model_nodes": schemas.MODEL_NODES_SCHEMA,
    "service_events": "event_id bigint, customer_id bigint, case_id bigint, event_type string, "
    "occurred_at timestamp",
    "account_closures": "customer_id bigint, closed_at timestamp",
    "feature_catalog": "feature_name string, feature_group string, readable_label string",
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_STRING_VALUES = [
    None,
    "",
    "nan",
    "a",
    "A",
    "a ",
    "café",
    "café",
    'x, "y"',
    "～",
    "\U0001f600",
]
_INTEGER_VALUES = [None, 0, 0, 1, 1, 2, 3, 12, 13, 52, 53]
_FLOAT_VALUES = [None, NAN, 0.0, -0.0, -2.5, 1.0, 15.0, 15.1, 40.25, 1e9]
_PROBABILITIES = [
    None,
    NAN,
    -1.0,
    55.0,
    0.0,
    1.0,
    0.5,
    0.1,
    0.031,
    0.009,
    0.013,
    0.3,
    0.00125,
]
_BAD_FIELDS = [
    "12%",
    " 1",
    "1.5",
    "1f",
    "2147483648",
    "1e999",
    "Infinity",
    "NA",
    "-",
    "+7",
    "٣",
]


def write_table(data_dir: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Write ``rows`` as one Parquet part file of a table, filling missing columns with null."""
    columns = map(str.split, SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"part-{part}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def format_csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_delivery_rows(lines_by_file: dict[str, list[str]]) -> list[dict]:
    """Build one ``delivery_lines`` row per line, using the file name prefix as ``file_kind``."""
    rows = [
        {
            "file_name": name,
            "file_kind": name.split("_")[0],
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


class EdgeCaseTableGenerator:
    """Generate reproducible edge-case tables from a random seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {
            "labelled_customers": self.labelled(),
            "scoring_customers": self.scoring(),
            "delivery_lines": self.deliveries(),
            "holdout_scores": self.holdout(),
            "published_predictions": self.published(),
            "prediction_feed": self.feed(),
            "model_nodes": self.model(),
            "feature_catalog": self.catalog(),
            "service_events": self.service_events(),
            "account_closures": self.closures(),
        }

    def _id(self) -> int:
        return (
            HOT_CUSTOMER_ID
            if self.random.random() < 1 / 3
            else self.random.randrange(-5, 70)
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def _customer(self, string_values: list) -> dict:
        values_by_type = {
            "string": string_values,
            "int": _INTEGER_VALUES,
            "double": _FLOAT_VALUES,
        }
        features = {
            name: self.random.choice(values_by_type[dtype])
            for name, dtype in schemas.FEATURE_TYPES.items()
        }
        return {"customer_id": self._id()} | features

    def _probability(self) -> float | None:
        if self.random.random() < 0.4:
            return self.random.choice(_PROBABILITIES)
        return self.random.random() ** 2

    def _prediction(self) -> dict:
        return {
            "customer_id": self._id() if self.random.random() < 0.95 else None,
            "churn_prediction": self.random.choice([0, 0, 0, 1, 1, 1, -1, None]),
            "churn_probability": self._probability(),
        }

    def labelled(self, num_rows: int = 110) -> list[dict]:
        choice = self.random.choice
        return self._with_copies(
            [
                self._customer(_STRING_VALUES)
                | {
                    "churn": int(self.random.random() < 0.3),
                    "age": self.random.randrange(18, 90),
                    "tenure_months": self.random.randrange(200),
                    "gender": choice(["f", "m"]),
                    "card_tier": choice(["only", None]),
                    "home_town": None,
                    "credit_card_flag": 1,
                    "consent_flag": choice([1, None]),
                    "emi_amount": choice([NAN, None]),
                    "credit_limit": choice([0.0, -0.0]),
                }
                for _ in range(num_rows)
            ]
        )

    def scoring(self, num_rows: int = 80) -> list[dict]:
        customers = [
            self._customer([*_STRING_VALUES, "new", "(all) "]) | {"age": 30}
            for _ in range(num_rows)
        ]
        return self._with_copies(customers)

    def deliveries(self) -> list[dict]:
        columns = ["customer_id", *schemas.FEATURE_TYPES]
        headers = {
            "labelled_plain.csv": [*columns, "churn"],
            "labelled_shuffled.csv": self.random.sample(
                [*columns, "churn", 'a "b", c'], 100
            ),
            "labelled_without_label.csv": columns,
            "scoring_plain.csv": columns,
            "scoring_renamed.csv": [
                "churn",
                *(c.title() if c == "age" else c for c in columns[:-1]),
            ],
            "scoring_without_id.csv": columns[1:],
        }
        lines_by_file = {"scoring_header_only.csv": [format_csv_line(columns)]}
        for file_name, header in headers.items():
            lines = [self._delivered_line(header) for _ in range(25)]
            quoted_header = ",".join(
                '"' + name.replace('"', '""') + '"' for name in header
            )
            header_line = (
                quoted_header if "shuffled" in file_name else format_csv_line(header)
            )
            lines_by_file[file_name] = [
                header_line,
                *self._with_copies([*lines, "", header_line]),
            ]
        rows = make_delivery_rows(lines_by_file)
        return self.random.sample(rows, len(rows))

    def _delivered_line(self, header: list[str]) -> str:
        values = self._customer(_STRING_VALUES) | {
            "churn": self.random.choice([0, 0, 0, 0, 1, 1, 1, "+1", 2, None, "yes"]),
            "gender": self.random.choice(["TRUE", "false"]),
            "card_tier": self.random.choice(["007", "12345678901234567890123"]),
            "home_town": self.random.choice(["N/A", "None", "NULL"]),
        }
        fields = [values.get(name, "x") for name in header]
        corruption_draw = self.random.random()
        if corruption_draw < 0.35:
            for _ in range(2):
                fields[self.random.randrange(len(fields))] = self.random.choice(
                    _BAD_FIELDS
                )
        elif corruption_draw < 0.45:
            fields = self.random.choice([fields[:-1], [*fields, ""], fields[:1]])
        return format_csv_line(fields)

    def holdout(self) -> list[dict]:
        def make_score(model_name: str) -> dict:
            return {
                "customer_id": self._id() + self.random.choice([0, 0, 0, 0, 1000]),
                "model_name": model_name,
                "fold": self.random.randint(1, 5),
                "churn": int(self.random.random() < 0.25),
                "probability": self._probability(),
            }

        return self._with_copies(
            [make_score("production") for _ in range(150)]
            + [
                make_score("coarse") | {"probability": self.random.randint(0, 8) / 8}
                for _ in range(60)
            ]
            + [
                make_score("no_churners") | {"churn": 0, "probability": 0.2}
                for _ in range(9)
            ]
            + [make_score("all_churners") | {"churn": 1, "fold": 2} for _ in range(9)]
            + [
                make_score("always_sure") | {"churn": 0, "probability": 1.0}
                for _ in range(3)
            ]
            + [make_score("unusable") | {"probability": NAN}]
        )

    def published(self) -> list[dict]:
        predictions = [self._prediction() for _ in range(120)]
        predictions.append(self._prediction() | {"churn_probability": float("inf")})
        predictions = self._with_copies(predictions)
        line_numbers = self.random.sample(range(1, 500), len(predictions))
        return [
            row | {"line_no": line_no}
            for row, line_no in zip(predictions, line_numbers)
        ]

    def feed(self, num_events: int = 300) -> list[dict]:
        base_time = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)
        rows = []
        for event_id in self.random.sample(range(10_000), num_events):
            event_time = base_time + datetime.timedelta(
                hours=3 * self.random.randrange(-12, 12)
            )
            event_time -= datetime.timedelta(microseconds=self.random.choice([0, 0, 1]))
            delay = datetime.timedelta(
                seconds=self.random.choice([0, 3600, 3600.000001, 9e6])
            )
            scored_at = event_time if self.random.random() < 0.95 else None
            event = {
                "event_id": event_id,
                "scored_at": scored_at,
                "received_at": event_time + delay,
            }
            rows.append(self._prediction() | event)
        return self._with_copies(rows)

    def model(self, num_trees: int = 7) -> list[dict]:
        features = [
            "unresolved_complaint_count",
            "balance_decline_percentage",
            "escalation_count",
        ]
        features += [
            name for name, dtype in schemas.FEATURE_TYPES.items() if dtype == "double"
        ][:10]
        nodes = []

        def build_subtree(tree_no: int, node_no: int, depth: int) -> None:
            is_leaf = depth == 0 or (node_no > 0 and self.random.random() < 0.25)
            nodes.append(
                {
                    "node_id": len(nodes),
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "feature_name": None if is_leaf else self.random.choice(features),
                    "split_value": self.random.choice([-2.5, 0.0, 1.0, 2.0, 15.0]),
                    "missing_left": self.random.random() < 0.5,
                    "split_gain": self.random.uniform(0.1, 50),
                    "node_value": self.random.uniform(-1, 1),
                }
            )
            # Give some leaves unreachable child nodes.
            if not is_leaf or (depth and self.random.random() < 0.3):
                for child_offset in (1, 2):
                    build_subtree(tree_no, 2 * node_no + child_offset, depth - 1)

        for i, tree_no in enumerate(self.random.sample(range(3, 40), num_trees)):
            build_subtree(tree_no, 0, depth=4 if i else 0)
        return self.random.sample(nodes, len(nodes))

    def catalog(self) -> list[dict]:
        return [
            {
                "feature_name": name,
                "feature_group": self.random.choice(["credit", "service", None]),
                "readable_label": self.random.choice([name.upper(), None]),
            }
            for name in [
                "retired_feature",
                *self.random.sample(list(schemas.FEATURE_TYPES), 70),
            ]
        ]

    def _moment(self) -> datetime.datetime | None:
        """Return a random timestamp, usually one the feed can also have, or occasionally None."""
        offset = datetime.timedelta(hours=3 * self.random.randrange(-12, 14))
        base_time = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)
        return base_time + offset if self.random.random() < 0.95 else None

    def service_events(self, num_events: int = 500) -> list[dict]:
        event_types = ["complaint_opened", "complaint_resolved"] * 3
        event_types += ["complaint_escalated", "Complaint_Opened", "note_added"]
        return self._with_copies(
            [
                {
                    "event_id": event_id,
                    "customer_id": self._prediction()["customer_id"],
                    "case_id": self.random.randrange(2),
                    "event_type": self.random.choice(event_types),
                    "occurred_at": self._moment(),
                }
                for event_id in range(num_events)
            ]
        )

    def closures(self) -> list[dict]:
        ids = [HOT_CUSTOMER_ID, *self.random.choices(range(8, 80), k=60)]
        return self._with_copies(
            [
                {"customer_id": customer_id, "closed_at": self._moment()}
                for customer_id in ids
            ]
        )
