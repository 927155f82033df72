"""Jobs over the manifest against pandas, on tables with NULLs and repeated rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import jobs

NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
TYPES = {"passenger_id": "bigint", "survived": "int", "age": "double", "name": "string", "recorded_at": "timestamp"}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def people(spark, odd_dir):
    """One row per passenger, as read without Spark, with its split."""
    people = pd.read_parquet(f"{odd_dir}/manifest.parquet").drop_duplicates("passenger_id")
    return people.merge(jobs.stratified_split(spark, odd_dir).select("passenger_id", "split").toPandas(), on="passenger_id")


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    def run(name):
        return [r.asDict() for r in getattr(jobs, name)(spark, odd_dir).collect()]
    return run


def keyed(rows, *keys):
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


def same(a, b):
    return (a is None and pd.isna(b)) or (a is not None and a == pytest.approx(b, rel=1e-9, abs=1e-12))


def fences(x, k=1.5):
    q1, q3 = np.quantile(x.dropna(), [0.25, 0.75])
    return q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def test_overview_and_missing_values(result, people):
    columns = [c for c in people.columns if c != "split"]
    seen, missing = keyed(result("overview"), "column_name"), result("null_profile")
    assert len(seen) == len(missing) == 16
    for c in columns:
        r = seen[c,]
        assert (r["rows"], r["columns"], r["has_missing"]) == (len(people), 16, bool(people[c].isna().any()))
        assert r["data_type"] == TYPES.get(c, r["data_type"])
    counts = sorted(((-int(people[c].isna().sum()), c) for c in columns))
    assert [(-r["missing"], r["column_name"]) for r in missing] == counts
    assert all(r["missing_pct"] == pytest.approx(100 * r["missing"] / len(people), abs=0.0051) for r in missing)


def test_roles_and_leakage(result, people):
    roles = {r["column_name"]: r["role"] for r in result("columns_by_role")}
    assert {c for c, role in roles.items() if role == "numeric"} == {"survived", "body", *NUMERIC} and len(roles) == 15
    rows = result("drop_leakage")
    assert len(rows) == len(people) and not {"boat", "body"} & set(rows[0])


def test_row_filters(result, people):
    assert {r["passenger_id"] for r in result("rows_missing_embarked")} == set(people[people.embarked.isna()].passenger_id)
    assert [r["passenger_id"] for r in result("preview")] == sorted(people.passenger_id)[:5]


def test_splits_compared(result, people):
    found = keyed(result("compare_splits"), "feature", "split")
    assert len(found) == 15
    for (feature, split), r in found.items():
        x = people[people.split == split][feature]
        assert all(same(r[s], getattr(x, s)()) for s in ("mean", "std", "min", "max"))


def test_survival_rates(result, people):
    people = people.assign(deck=people.cabin.str[:1].replace("", None), pclass=people.pclass.astype(str))
    found = keyed(result("target_rate"), "feature", "value", "split")
    expected = 0
    for feature in ("sex", "pclass", "embarked", "deck"):
        for (value, split), group in people.groupby([feature, "split"]):
            r = found[feature, value, split]
            assert r["count"] == len(group) and r["rate"] == pytest.approx(group.survived.mean(), abs=0.00051)
            expected += 1
    assert len(found) == expected


def test_histogram_counts(result, people):
    found = keyed(result("histogram"), "feature", "split", "bin")
    assert len(found) == 180
    for feature in ("age", "fare"):
        for split, group in people.groupby("split"):
            x = group[feature].dropna()
            edges = x.min() + (x.max() - x.min()) / 30 * np.arange(31)
            rows = [found[feature, split, i] for i in range(30)]
            assert [r["lower"] for r in rows] == pytest.approx(list(edges[:-1])) and rows[29]["upper"] == pytest.approx(edges[30])
            for i, r in enumerate(rows):
                assert r["count"] == ((x >= r["lower"]) & ((x < r["upper"]) | (i == 29))).sum()


def test_pair_density_counts(result, people):
    found, pairs = result("pair_density"), {}
    for r in found:
        pairs.setdefault((r["feature_x"], r["feature_y"]), {})[r["bin_x"], r["bin_y"]] = r["count"]
    assert set(pairs) == {(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:]}
    for (a, b), cells in pairs.items():
        both = people[[a, b]].dropna().astype(float)
        expected = np.histogram2d(both[a], both[b], bins=10)[0]
        assert sum(cells.values()) == len(both)
        # values on an edge may round to either side in NumPy's own edges
        off = sum(abs(cells.get((i, j), 0) - expected[i, j]) for i in range(10) for j in range(10))
        assert off <= 0.1 * len(both) and all(n > 0 for n in cells.values())


def test_correlations(result, people):
    columns = ["survived", *NUMERIC]
    found, expected = keyed(result("correlation_matrix"), "feature_a", "feature_b"), people[columns].astype(float).corr()
    assert len(found) == 36
    assert all(same(r["r"], expected.loc[a, b]) for (a, b), r in found.items())


def test_exploration_report(result, people):
    found = keyed(result("eda_report"), "section", "item")
    q1, q3, lower, upper = fences(people.fare)
    outliers = {"q1": q1, "q3": q3, "iqr": q3 - q1, "lower": lower, "upper": upper, "count": ((people.fare < lower) | (people.fare > upper)).sum()}
    assert all(same(found["fare_outliers", item]["value"], value) for item, value in outliers.items())
    assert [found["class_count", str(c)]["value"] for c in (0, 1)] == [(people.survived == c).sum() for c in (0, 1)]
    assert {i for s, i in found if s == "numeric_column"} == {"survived", "body", *NUMERIC}


def test_fare_limits_come_from_training_rows(result, people):
    people = people.set_index("passenger_id")
    train = people[people.split == "train"].fare
    _, _, lower, upper = fences(train)
    low, high = np.quantile(train.dropna(), [0.05, 0.95])
    spread = 3 * train.std()
    for name, out, a, b in (("clip_fare_iqr", "fare_clipped", lower, upper), ("winsorize_fare", "fare_capped", low, high),
                            ("clip_fare_sigma", "fare_clipped", train.mean() - spread, train.mean() + spread)):
        rows = result(name)
        assert len(rows) == len(people)
        assert all(same(r[out], np.clip(people.fare[r["passenger_id"]], a, b)) for r in rows)
    kept = {r["passenger_id"] for r in result("remove_fare_outliers")}
    assert kept == set(people[(people.split != "train") | people.fare.between(lower, upper)].index)


def test_fare_bands_and_robust_scaling(result, people):
    people = people.set_index("passenger_id")
    edges = np.quantile(people[people.split == "train"].fare.dropna(), [0.25, 0.5, 0.75])
    for r in result("fare_quartile_bins"):
        fare = people.fare[r["passenger_id"]]
        assert r["fare_band"] == (None if pd.isna(fare) else np.searchsorted(edges, fare, side="right"))
    ages = pd.DataFrame(result("impute_age_by_group")).set_index("passenger_id")
    q1, q2, q3 = np.quantile(ages[ages.split == "train"].age, [0.25, 0.5, 0.75])
    assert all(same(r["age"], (ages.age[r["passenger_id"]] - q2) / ((q3 - q1) or 1)) for r in result("robust_scale"))


def test_frequent_and_most_frequent_values(result, people):
    train = people[people.split == "train"]
    counts = train.home_dest.value_counts()
    assert {r["home_dest"]: r["count"] for r in result("frequent_categories")} == counts[counts >= 11].to_dict()
    mode = min(train.embarked.mode())
    ports = people.set_index("passenger_id").embarked.fillna(mode)
    assert all(r["embarked"] == ports[r["passenger_id"]] for r in result("impute_embarked_mode"))


def test_runs_evaluated(spark, odd_dir, result):
    scores = pd.read_parquet(f"{odd_dir}/model_scores.parquet").drop_duplicates("score_id")
    found = keyed(result("evaluate_runs"), "run_id", "split")
    groups = dict(list(scores[scores.split != "train"].groupby(["run_id", "split"])))
    assert set(found) == set(groups)
    for key, group in groups.items():
        r = found[key]
        assert r["rows"] == len(group) and r["accuracy"] == pytest.approx((group.predicted == group.survived).mean())
        for c in (0, 1):
            hit = ((group.predicted == c) & (group.survived == c)).sum()
            p, q = (hit / n if n else 0 for n in ((group.predicted == c).sum(), (group.survived == c).sum()))
            assert [r[f"{m}_{c}"] for m in ("precision", "recall", "f1")] == pytest.approx([p, q, 2 * p * q / (p + q) if p + q else 0])
        ranks, positive = group.score.rank(), group.survived == 1
        n, m = positive.sum(), (~positive).sum()
        area = (ranks[positive].sum() - n * (n + 1) / 2) / (n * m) if n and m else math.nan
        assert same(r["roc_auc"], area)


def test_best_features_come_first(result):
    scores = sorted(result("mutual_information"), key=lambda r: (-r["mi"], r["feature"]))
    chosen = result("mutual_info_select")
    assert [r["feature"] for r in sorted(chosen, key=lambda r: r["rank"])] == [r["feature"] for r in scores][:15]
