"""Corrupt games and export lines must not stop or mislead a job."""

from decimal import Decimal

from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.sources import exports as X

GAMES = "sid string, sname string, rank int, gid string, kill int, death int, assist int, wards int, cs int, length int"


# Made-up counters: the largest that 32 bits hold, over one second.
def test_a_huge_creep_score_keeps_its_exact_rate_in_totals(spark):
    rows = [("a", "n", 1, "g", 1, 1, 1, 1, 2**31 - 1, 1), ("a", "n", 1, "h", 1, 1, 1, 1, 34, 1600), ("b", "n", 1, "g", 1, 1, 1, 1, 2**31 - 1, 60)]
    games = spark.createDataFrame(rows, GAMES)
    totals = {r["sid"]: r["rate_sum"] for r in FT.player_totals(C.valid_game_measures(games)).collect()}
    assert totals == {"a": Decimal((2**31 - 1) * 60) + Decimal("1.28"), "b": Decimal(2**31 - 1)}
    assert [r["cs_per_min"] for r in C.cs_per_minute(games).collect()] == [None, Decimal("1.28"), Decimal(2**31 - 1)]
    assert C.typed_game_rows(games).first()["cs_per_min"] == (2**31 - 1) * 60


# Made-up lines: one object, and objects followed by numbers that equal the length of the line.
def test_text_after_the_object_rejects_an_export_line(spark):
    lines = ['{"sid":"1"}', '{"sid":"1"},14', '{"sid":"1"},19,null', '{"sid":"1"} {}', '{"sid":"1"}]', '[{"sid":"1"}]', '{"sid":"1"},']
    rows = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, export_file string, line string")
    reasons = [r["reason"] for r in X.parse_export_lines(rows).orderBy("line_id").collect()]
    assert reasons == [None] + ["malformed"] * 6
