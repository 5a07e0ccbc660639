"""Brute-force reference implementations of queries that cannot be expressed in DuckDB."""

import re
import statistics
from collections import Counter, defaultdict

import numpy as np

from tallyhouse.schema import (
    BALLOT_COLUMNS,
    COUNT_COLUMNS,
    FIELDS,
    DIGITS_ONLY_COLUMNS,
    NONZERO_COLUMNS,
)
from tests.support import expected_rows, read_table_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def is_one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def _count_spellings(data_dir):
    """Count the occurrences of each uppercased town name per province."""
    counts_by_province = defaultdict(Counter)
    for row in expected_rows("trimmed_returns", data_dir):
        if row["town"]:
            counts_by_province[row["province"].upper()][row["town"].upper()] += 1
    return counts_by_province


def nearest_region_names(data_dir):
    registry_regions = [
        row["region"] for row in expected_rows("registry_regions", data_dir)
    ]
    region_counts = Counter(
        row["region"] for row in expected_rows("trimmed_returns", data_dir)
    )
    for region, row_count in region_counts.items():
        if region and region not in registry_regions:
            distance, name = min(
                (edit_distance(region.upper(), name), name) for name in registry_regions
            )
            yield {
                "region": region,
                "row_count": row_count,
                "nearest_region": name,
                "distance": distance,
                "fallback_agrees": name == "SICILIA",
            }


def match_misspelt_towns(data_dir):
    registry = defaultdict(set)
    for row in expected_rows("registry_towns", data_dir):
        registry[row["province"]].add(row["town"])
    for province, town_counts in _count_spellings(data_dir).items():
        for town in town_counts.keys() - registry[province]:
            candidates = [
                name for name in registry[province] if is_one_edit_apart(town, name)
            ]
            yield {
                "province": province,
                "town": town,
                "row_count": town_counts[town],
                "candidate_count": len(candidates),
                "proposed_town": min(candidates, default=None),
            }


def town_spelling_groups(data_dir):
    for province, town_counts in _count_spellings(data_dir).items():
        unvisited = set(town_counts)
        while unvisited:
            component = [unvisited.pop()]
            for member in component:
                neighbors = {
                    town for town in unvisited if is_one_edit_apart(member, town)
                }
                unvisited -= neighbors
                component += neighbors
            for town in component if len(component) > 1 else ():
                yield {
                    "province": province,
                    "town": town,
                    "canonical_town": min(
                        component, key=lambda name: (-town_counts[name], name)
                    ),
                    "row_count": town_counts[town],
                    "group_size": len(component),
                }


def iterative_outlier_trimming(data_dir):
    turnouts_by_province = defaultdict(list)
    for row in expected_rows("classify_returns", data_dir):
        if (row["electors"] or 0) > 0 and row["voters"] is not None:
            turnouts_by_province[row["province"]].append(
                row["voters"] / row["electors"]
            )
    for province, turnouts in turnouts_by_province.items():
        remaining, iterations = turnouts, 0
        while len(remaining) > 1:
            mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
            inliers = [
                turnout for turnout in remaining if abs(turnout - mean) <= 3 * stddev
            ]
            if len(inliers) == len(remaining):
                break
            remaining, iterations = inliers, iterations + 1
        yield {
            "province": province,
            "rounds": iterations,
            "kept_rows": len(remaining),
            "removed_rows": len(turnouts) - len(remaining),
            "mean_turnout": statistics.mean(remaining),
            "stddev_turnout": (
                statistics.stdev(remaining) if len(remaining) > 1 else None
            ),
        }


def no_spoilt_size_model(data_dir):
    rows = expected_rows("clean_returns", data_dir)
    if not rows:
        return
    suspect_ids = {
        row["return_id"] for row in expected_rows("no_spoilt_ballot_towns", data_dir)
    }
    features = np.array([(1, np.log(row["voters"])) for row in rows])
    labels = np.array([row["return_id"] in suspect_ids for row in rows])
    weights = np.zeros(2)
    for _ in range(60):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    provinces = np.array([row["province"] for row in rows])
    for province in set(provinces):
        province_mask = provinces == province
        yield {
            "province": str(province),
            "clean_rows": int(province_mask.sum()),
            "suspect_rows": int(labels[province_mask].sum()),
            "expected_rows": float(probabilities[province_mask].sum()),
            "intercept": float(weights[0]),
            "slope": float(weights[1]),
        }


def _parse_fields(text, separator):
    """Parse one delimited record into unquoted fields, or return None if it is malformed."""
    field_pattern = rf'"(?:[^"]|"")*"|(?!")[^{separator}\n]*'
    if not re.fullmatch(f"(?:(?:{field_pattern}){separator})+", text + separator):
        return None
    raw_fields = re.findall(f"({field_pattern}){separator}", text + separator)
    return [f[1:-1].replace('""', '"') if f.startswith('"') else f for f in raw_fields]


def _parse_integer(cell):
    is_integer = re.fullmatch(r"[\t-\r ]*[+-]?[0-9]+[\t-\r ]*", cell)
    return int(cell) if is_integer and -(2**63) <= int(cell) < 2**63 else None


def _to_typed_row(fields):
    names = [
        re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", name) for name in fields[:3]
    ]
    return dict(zip(FIELDS, [*names, *map(_parse_integer, fields[3:])]))


def _repair_payload(payload):
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        text = payload.decode("latin-1")
    fields = _parse_fields(re.sub(r"\r?\n\Z", "", text), ",") or []
    if len(fields) > 12 and not re.search("[0-9]", "".join(fields[2:-9])):
        fields[2:-9] = [",".join(fields[2:-9])]
    if len(fields) != 12:
        return "field_count", {}
    row = _to_typed_row(
        [*fields[:3], *(count.removesuffix(".0") for count in fields[3:])]
    )
    if None in row.values():
        return "not_integer", {}
    return "replayed", {
        name: "" if value == "nan" else value for name, value in row.items()
    }


def replay_dead_letters(data_dir):
    assignment = {
        tuple(row.values()) for row in read_table_rows(data_dir, "topic_partitions")
    }
    for message in expected_rows("stream_dead_letters", data_dir):
        payload = bytes.fromhex(message.pop("payload_hex") or "")
        topic = message["topic"] if message["topic"] in dict(assignment) else "SICILIA"
        outcome, row = _repair_payload(payload) if payload else ("empty", {})
        if (topic, message["partition_no"]) not in assignment:
            outcome, row = "unassigned", {}
        yield {
            **message,
            "replay_topic": topic,
            "outcome": outcome,
            **dict.fromkeys(FIELDS),
            **row,
        }


def _get_clean_feed_rows(data_dir):
    """Yield ``(priority, row)`` for clean rows of the three feeds, for deduplication by town."""

    def is_valid(row):
        return (
            None not in (row[column] for column in COUNT_COLUMNS)
            and all(row[column] >= 0 for column in DIGITS_ONLY_COLUMNS)
            and sum(row[column] for column in BALLOT_COLUMNS) == row["voters"]
            and all(row[column] for column in NONZERO_COLUMNS)
        )

    for row in expected_rows("clean_returns", data_dir):
        yield (3, row["return_id"]), {**row, "feed": "returns"}
    seen_files = set()
    for line in sorted(
        read_table_rows(data_dir, "return_lines"), key=lambda line: line["line_id"]
    ):
        fields = ((_parse_fields(line["line_text"], ";") or []) + [""] * 12)[:12]
        if line["source_file"] in seen_files and all(map(str.isdigit, fields[3:6])):
            if is_valid(row := _to_typed_row(fields)):
                yield (2, line["line_id"]), {**row, "feed": "lines"}
        seen_files.add(line["source_file"])
    for row in filter(is_valid, expected_rows("stream_decode_messages", data_dir)):
        yield (1, row["msg_offset"], row["topic"], row["partition_no"]), {
            **row,
            "feed": "messages",
        }


def consolidate_feeds(data_dir):
    registry = defaultdict(dict)
    candidates = defaultdict(list)
    for row in expected_rows("registry_towns", data_dir):
        registry[row["province"]].setdefault(row["town"], set()).add(row["region"])
        candidates[row["province"], row["town"]] = []
    for priority, row in _get_clean_feed_rows(data_dir):
        province, town = row["province"].upper(), row["town"].upper()
        if town and town not in registry[province]:
            fuzzy_matches = [
                name for name in registry[province] if is_one_edit_apart(town, name)
            ]
            town = fuzzy_matches[0] if len(fuzzy_matches) == 1 else town
        if town:
            candidates[province, town].append((priority, row))
    for (province, town), rows in candidates.items():
        _, selected_row = max(rows, key=lambda pair: pair[0], default=(None, {}))
        regions = registry[province].get(town, set()) - {""}
        yield {
            "province": province,
            "town": town,
            "region": min(regions, default=selected_row.get("region", "")),
            "registered": town in registry[province],
            "candidate_count": len(rows),
            **{name: selected_row.get(name) for name in ("feed", *COUNT_COLUMNS)},
        }
