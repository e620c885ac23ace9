"""Brute-force reference implementations for testing algorithms that cannot be expressed in SQL."""

import json
import math
import re
from decimal import Decimal
from fractions import Fraction

import numpy as np

from propense.contacts import CONTACTS_LAYOUT, REQUEST_BOUNDS


def ecdf_differences(sample_a, sample_b) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of both samples and the absolute difference between their ECDFs at each value."""
    sample_a, sample_b = np.sort(sample_a), np.sort(sample_b)
    values = np.unique(np.concatenate([sample_a, sample_b])).astype(float)
    ecdfs = [
        np.searchsorted(sample, values, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return values, np.abs(ecdfs[0] - ecdfs[1])


def wasserstein(sample_a, sample_b) -> float:
    values, differences = ecdf_differences(sample_a, sample_b)
    return float((differences[:-1] * np.diff(values)).sum())


def exact_ks_p_value(statistic: float, n: int, m: int) -> float:
    """Compute the exact KS p-value from an integer count of the lattice paths that stay below the statistic."""
    n, m = sorted((n, m))
    bound, paths = round(statistic * n * m), {0: 1}
    for i in range(n + 1):
        previous_paths, paths = paths, {}
        for j in range(max(0, (i * m - bound) // n), min(m, (i * m + bound) // n) + 1):
            if abs(i * m - j * n) < bound:
                paths[j] = previous_paths.get(j, 0) + paths.get(j - 1, 0)
    return float(1 - Fraction(paths.get(m, 0), math.comb(n + m, n)))


def ks_test(baseline, current) -> tuple:
    """Run a two-sample KS test and return (baseline_count, current_count, statistic, p_value, drifted)."""
    n, m = len(baseline), len(current)
    if not n or not m:
        return n, m, None, None, False
    statistic = float(ecdf_differences(baseline, current)[1].max())
    if max(n, m) <= 10_000:
        p_value = exact_ks_p_value(statistic, n, m)
    else:
        x = max(statistic * math.sqrt(n * m / (n + m)), 1e-9)
        theta = sum(
            math.exp(-(((2 * k - 1) * math.pi / x) ** 2) / 8) for k in range(1, 2000)
        )
        p_value = 1 - math.sqrt(2 * math.pi) / x * theta
    return n, m, statistic, p_value if p_value >= 1e-12 else 0.0, p_value < 0.05


def nearest_neighbours(ids, points, k: int) -> list[tuple]:
    """Return (id, rank, neighbour id, distance) for each point's k nearest neighbours, breaking ties by lowest id."""
    order = np.argsort(ids)
    ids = np.asarray(ids)[order].tolist()
    points = np.asarray(points, dtype=float)[order]
    neighbours = []
    for i, point in enumerate(points):
        sq_distances = np.square(points - point).sum(axis=1)
        sq_distances[i] = np.inf
        count = min(k, len(ids) - 1)
        candidates = np.flatnonzero(
            sq_distances <= np.partition(sq_distances, count - 1)[count - 1]
        )
        for rank, j in enumerate(
            candidates[np.argsort(sq_distances[candidates], kind="stable")][:count], 1
        ):
            neighbours.append((ids[i], rank, ids[j], math.sqrt(sq_distances[j])))
    return neighbours


def tomek_links(ids, points, targets) -> dict:
    """Map the id of each row in a Tomek link to the id of the other row in that link."""
    nearest = {
        row_id: neighbour_id
        for row_id, _, neighbour_id, _ in nearest_neighbours(ids, points, 1)
    }
    target_by_id = dict(zip(ids, targets))
    return {
        row_id: neighbour_id
        for row_id, neighbour_id in nearest.items()
        if nearest[neighbour_id] == row_id
        and target_by_id[row_id] != target_by_id[neighbour_id]
    }


def parse_payload(payload: str | None) -> list[tuple]:
    """Parse a JSON payload into one (record_no, the sixteen features, errors) tuple per record."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            payload, parse_constant=reject_constant, parse_float=Decimal
        )
    except (TypeError, ValueError):
        document = None
    records = document if isinstance(document, list) else [document]
    return [
        (record_no, *_parse_record(record))
        for record_no, record in enumerate(records, 1)
    ]


def _parse_record(record) -> tuple:
    if not isinstance(record, dict):
        return *[None] * len(CONTACTS_LAYOUT.features), "malformed"
    values, errors = [], []
    for name in CONTACTS_LAYOUT.features:
        raw = record.get(name)
        value = (
            _parse_integer(raw)
            if name in CONTACTS_LAYOUT.numeric
            else raw if isinstance(raw, str) else None
        )
        min_value, max_value = REQUEST_BOUNDS.get(name, (None, None))
        if value is None:
            errors.append(f"{name}:{'type' if name in record else 'missing'}")
        elif (min_value is not None and value < min_value) or (
            max_value is not None and value > max_value
        ):
            errors.append(f"{name}:range")
            value = None
        values.append(value)
    return *values, ",".join(errors)


def _parse_integer(raw) -> int | None:
    if isinstance(raw, str) and re.fullmatch(r"\s*[+-]?\d+(\.0+)?\s*", raw, re.ASCII):
        raw = int(raw.split(".")[0])
    if (
        isinstance(raw, Decimal)
        and raw.copy_abs() <= 2**63
        and raw == raw.to_integral_value()
    ):
        raw = int(raw)
    return raw if type(raw) is int and -(2**63) <= raw < 2**63 else None
