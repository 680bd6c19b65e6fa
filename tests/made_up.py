"""Synthetic reports, messages, scores and models for tests, including deliberately invalid data."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np

from crashsift.rules import COLLISION_TYPES, ROAD_USERS, SEVERITIES, UNSTATED

SCALING = {"x_mean": 121.02, "x_scale": 0.03, "y_mean": 14.58, "y_scale": 0.05}

# This timestamp does not exist in the test session's time zone because it falls in a DST gap.
_BASE_SENT_AT = datetime(2015, 3, 8, 2, 15)

_BAD_TIMES = [
    None,
    "",
    "2015-02-29 10:00:00",
    "1/1/0000 1:00",
    "1/1/2015 24:00",
    "1/1/2015 1:00\n",
]
_BAD_NUMBERS = [None, math.nan, 0.0, -0.0, math.inf]
_BAD_SEVERITIES = [None, "", "fatal", "Injury ", "it's ${odd}\\", "\U0001f697", "ﬁ"]
_BAD_UTC_TIMES = ["24:00", "-3:00", "--:--", " 25:00", "9999999999:"]
_BAD_LAST_PROBABILITIES = [None, math.nan, -1.0, 1.01]
_ADDRESSES = [
    "élm AVE. n.b.",
    " Élm\tave  (nb)\r\n",
    "bgy o'NEIL-ñu q.c.",
    "Ave,\xa0nb S.B. brgy",
]


def make_accident(**overrides) -> dict:
    """Build a valid report's study columns with ``overrides`` applied; ``hour`` sets its time."""
    hour = overrides.pop("hour", 8)
    return {
        "datetime_pst": f"2015-03-02 {hour:02}:15:00",
        "severity": "Property",
        "x": 121.0,
        "y": 14.6,
        "collision_type": "Rear-End",
        **overrides,
    }


def add_row_ids(reports: Iterable[dict]) -> list[dict]:
    """Return the reports as archive rows with a sequential ``row_id`` starting at 1."""
    return [{**report, "row_id": row_id} for row_id, report in enumerate(reports, 1)]


def make_model_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build model tables with huge and tied logits, dead units, duplicate and outlier centroids."""
    rng = np.random.default_rng(seed)

    def sample_normal(*shape: int, scale: float = 0.5) -> list:
        return (scale * rng.standard_normal(shape)).tolist()

    centroids = sample_normal(3, 7)
    return {
        "linear_models": [
            {
                "model_name": name,
                **SCALING,
                "weights": sample_normal(7, 7, scale=scale),
                "bias": sample_normal(7, scale=scale),
            }
            for name, scale in (("plain", 0.5), ("it's ${huge}", 900), ("undecided", 0))
        ],
        "network_models": [
            {
                "model_name": name,
                **SCALING,
                "w1": sample_normal(7, hidden_units),
                "b1": [-99.0, *sample_normal(hidden_units - 1)],
                "w2": sample_normal(hidden_units, 7),
                "b2": sample_normal(7),
            }
            for name, hidden_units in (("plain", 3), ("wide", 9))
        ],
        "cluster_models": [
            {"k": len(model_centroids), **SCALING, "centres": model_centroids}
            for model_centroids in (
                centroids[:1],
                centroids[:2],
                [*centroids, centroids[1], [50.0] * 7],
            )
        ],
    }


def make_learnable_reports(count: int, seed: int = 0) -> list[dict]:
    """Build valid reports whose type is predictable from latitude or, for a rare type, severity."""
    rng = random.Random(seed)

    def make_report() -> dict:
        is_north = rng.random() < 0.4
        severity = rng.choices(SEVERITIES, (80, 15, 5))[0]
        likely_type = {"Fatal": "Head-On"}.get(
            severity, "Rear-End" if is_north else "Side Swipe"
        )
        date = f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(2010, 2016)}"
        return make_accident(
            datetime_pst=f"{date} {rng.randrange(24)}:30",
            x=rng.gauss(121.05 if is_north else 120.99, 0.004),
            y=rng.gauss(14.65 if is_north else 14.54, 0.004),
            severity=severity,
            collision_type=(
                likely_type if rng.random() < 0.8 else rng.choice(COLLISION_TYPES)
            ),
            road=rng.choice(["Elm", "elm", "Ash", None]),
        )

    return add_row_ids(make_report() for _ in range(count))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build tables with nulls, NaN, invalid labels, boundary times, ties, duplicates and skew."""
    rng = random.Random(seed)
    reports = [_make_edge_case_report(rng) for _ in range(400)]
    feed = [_make_edge_case_message(rng, message_id) for message_id in range(300)]
    scores = [
        _make_edge_case_score(rng, model_name, row_id, decimals)
        for model_name, decimals in (("baseline", 1), ("Zed", 0), ("élan", 9), ("", 2))
        for row_id in rng.sample(range(450), 150)
    ]
    return {
        "accident_reports": add_row_ids(reports + reports[:9]),
        "report_feed": feed + feed[:20] + feed[:1] * 100,
        "submitted_scores": scores + scores[::7] + scores[:1] * 200,
        **make_model_tables(seed),
    }


def _choose_weighted(
    rng: random.Random, common_values: Sequence, rare_values: Sequence
):
    return rng.choice(rare_values if rng.random() < 0.12 else common_values)


def _random_identifier(rng: random.Random) -> str | None:
    return _choose_weighted(
        rng, ["hot", f"r{rng.randrange(150)}", f"R{rng.randrange(150)}"], [None, ""]
    )


def _random_study_values(rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        return make_accident()
    hour = rng.randrange(24)
    timestamps = [
        f"2016-02-29t{hour:02}:00:59",
        f"3/8/2015 {hour}:30",
        f"01/2/0900 {hour % 12 + 1}:05:00 pM",
        "12/31/2014 12:00:00 am",
    ]
    grid_edge_x = 120.96 + rng.randrange(30) * 0.004
    collision_types = [*COLLISION_TYPES[2:], UNSTATED]
    return {
        "datetime_pst": _choose_weighted(
            rng, timestamps, [*_BAD_TIMES, "5 June 2013 19:30"]
        ),
        "severity": _choose_weighted(rng, SEVERITIES, _BAD_SEVERITIES),
        "x": _choose_weighted(
            rng, [120.96, 121.08, grid_edge_x], [*_BAD_NUMBERS, 121.0800001]
        ),
        "y": _choose_weighted(
            rng, [14.51, 14.68, rng.uniform(14.51, 14.68)], _BAD_NUMBERS
        ),
        "collision_type": _choose_weighted(
            rng, collision_types, [None, "", UNSTATED.lower()]
        ),
    }


def _make_edge_case_report(rng: random.Random) -> dict:
    return {
        **_random_study_values(rng),
        "incidentdetails_id": _random_identifier(rng),
        "address": _choose_weighted(rng, _ADDRESSES, [None, "", " \t"]),
        "time_utc": _choose_weighted(
            rng, ["00:15:00", "00:10:00", "23:59:00"], _BAD_UTC_TIMES
        ),
        "date_utc": _choose_weighted(
            rng, ["2015-03-02", "2016-02-28"], [None, "2015-02-30"]
        ),
        "reporting_agency": rng.choice(["Patrol", "patrol", "", None]),
        "road": rng.choice(["Elm", None]),
        "location_text": f"Place {rng.randrange(40)}",
        "description": rng.choice([None, "", 'said "stop", then\nleft']),
        **{
            f"injured_{group}": _choose_weighted(rng, [0], [None, 2, 2**31 - 1])
            for group in ROAD_USERS
        },
        "injured_total": rng.choice([0, 2]),
        "killed_total": rng.choice([None, 0, 0, 1]),
    }


def _make_edge_case_message(rng: random.Random, message_id: int) -> dict:
    delay = timedelta(hours=6 * rng.randrange(12), microseconds=rng.randrange(2))
    return {
        "message_id": message_id,
        "sent_at": _BASE_SENT_AT + delay,
        "incidentdetails_id": _random_identifier(rng),
        **_random_study_values(rng),
    }


def _make_edge_case_score(
    rng: random.Random, model_name: str, row_id: int, decimals: int
) -> dict:
    valid_vector = [round(rng.random(), decimals) for _ in range(6)] + [-0.0]
    invalid_vectors = [
        None,
        [],
        [0.1] * 8,
        *([0.1] * 6 + [last] for last in _BAD_LAST_PROBABILITIES),
    ]
    return {
        "row_id": row_id,
        "model_name": model_name,
        "scored_at": _BASE_SENT_AT + timedelta(days=rng.randrange(70)),
        "actual_type": _choose_weighted(
            rng, COLLISION_TYPES[1 : 3 + len(model_name) % 5], [None, UNSTATED]
        ),
        "probabilities": _choose_weighted(rng, [valid_vector], invalid_vectors),
    }
