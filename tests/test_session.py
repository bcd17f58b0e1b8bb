"""Session helpers: small literal frames and the shared work folder."""

import math

from plinth.session import local_frame, new_work_dir, work_root


def test_local_frame_keeps_values_exactly(spark):
    rows = [("it's a \\ back\nslash", None, float("nan"), True),
            ("x", 3, float("-inf"), False),
            ("Кириллица 😀", -2, 1e-300, None),
            # Made up for the test: text that Spark would replace if it stood in SQL.
            ("${spark.app.name} ${env:HOME}", 5, 1.0, True),
            ("z", 2**31 - 1, 0.1 + 0.2, True)]
    got = local_frame(spark, rows, "a string, b int, c double, d boolean").collect()
    assert len(got) == len(rows)
    for g, want in zip(got, rows):
        assert (g["a"], g["b"], g["d"]) == (want[0], want[1], want[3])
        assert g["c"] == want[2] or (math.isnan(g["c"]) and math.isnan(want[2]))


def test_local_frame_empty_and_wide(spark):
    empty = local_frame(spark, [], "a string, n bigint")
    assert empty.collect() == [] and empty.columns == ["a", "n"]
    many = local_frame(spark, [(str(i), i * 0.5) for i in range(1000)], "t string, v double")
    assert sorted(r["v"] for r in many.collect()) == [i * 0.5 for i in range(1000)]


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
