"""Matching, profiles, change log and briefing on the hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import changes as C
from chargeflow.operators import matching as M
from chargeflow.operators import profiles as P
from tests.fixtures import SESSIONS, sessions_df, status_df


@pytest.fixture(scope="module")
def inputs(spark):
    return sessions_df(spark), status_df(spark)


@pytest.fixture(scope="module")
def profiles(inputs):
    return P.session_profiles(*inputs).cache()


def test_session_time_cases(spark):
    rows = [(1, 1, 1, 1, 1616929035, 1616929036), (2, 1, 1, 1, 1510337832, 1510376390), (3, 1, 1, 1, 1618482951, 1618486833)]
    df = spark.createDataFrame(rows, "id long, charger_id long, user_id long, energy long, start_time long, end_time long")
    got = {r.id: r.session_time for r in P.add_session_time(df).collect()}
    assert got == {1: 1, 2: 38558, 3: 3882}


def test_session_time_edges(inputs):
    got = {r.id: r.session_time for r in P.add_session_time(inputs[0]).collect()}
    assert got == {1: 100, 2: 100, 3: 100, 4: 60, 5: None, 6: -100, 7: 0, 8: 100}


def test_join_counts(inputs):
    joined = M.session_status_join(*inputs)
    assert joined.count() == 14
    unmatched = sorted(r.id for r in joined.where(F.col("charger_timestamp").isNull()).collect())
    assert unmatched == [5, 6, 8]
    # A reading on a shared bound goes to both sessions.
    both = joined.where(F.col("charger_timestamp") == 200).select("id").collect()
    assert sorted(r.id for r in both) == [1, 2]


def test_bucket_width_does_not_change_matches(inputs):
    base = sorted(map(tuple, M.session_status_join(*inputs).select("id", "charger_timestamp").collect()), key=repr)
    for width in (1, 7, 50, 100000):
        other = M.session_status_join(*inputs, bucket_seconds=width).select("id", "charger_timestamp").collect()
        assert sorted(map(tuple, other), key=repr) == base


def test_readings_and_groups(inputs):
    readings = M.phase_readings(*inputs)
    assert readings.count() == 13
    assert P.phase_stats(readings).count() == 6


def test_phase_stats_values(inputs):
    stats = {(r.id, r.phase_id): r for r in P.phase_stats(M.phase_readings(*inputs)).collect()}
    s = stats[(1, 1)]
    assert (s.avg_temperature, s.max_temperature, s.min_temperature) == pytest.approx((310 / 3, 110, 100))
    assert (s.avg_ac_current_rms, s.max_ac_current_rms, s.min_ac_current_rms) == pytest.approx((32 / 3, 16, 0))
    s = stats[(1, 2)]
    assert (s.avg_ac_current_rms, s.max_ac_current_rms, s.min_ac_current_rms) == (15, 20, 10)
    s = stats[(4, 3)]
    assert (s.avg_temperature, s.max_temperature, s.min_temperature) == (40, 42, 38)
    s = stats[(7, 1)]
    assert (s.avg_temperature, s.max_temperature, s.min_temperature) == (35, 50, 20)


def test_series_keep_nulls_and_sort(inputs):
    series = {(r.id, r.phase_id): r for r in P.phase_series(M.phase_readings(*inputs)).collect()}
    assert series[(1, 2)].ac_current_rms == [[100, 10], [150, None], [200, 20]]
    assert series[(7, 1)].temperature == [[150, 20], [150, 50]]


def test_profiles_shape(profiles):
    assert profiles.count() == 4
    assert profiles.columns == ["id", "charger_id", "energy", "start_time", "end_time", "charge_profile", "session_time"]
    row = profiles.where("id = 1").first()
    assert list(row.charge_profile.keys()) == [1, 2]
    assert list(row.charge_profile[1].asDict().keys())[:3] == ["temperature", "ac_current_rms", "ac_voltage_rms"]


def test_profile_lookup(profiles):
    assert P.profile_lookup(profiles, 1, 2, "min_temperature").first().value == 90.0
    assert P.profile_lookup(profiles, 1, 3, "min_temperature").first().value is None
    assert P.profile_lookup(profiles, 8, 2, "min_temperature").count() == 0
    with pytest.raises(ValueError):
        P.profile_lookup(profiles, 1, 2, "median_temperature")


EXPECTED_CHANGES = {
    (1, 10, 1, 150, 100, 110, "temperature"),
    (1, 10, 1, 200, 16, 0, "ac_current_rms"),
    (1, 10, 2, 150, 200, 230, "ac_voltage_rms"),
    (2, 10, 1, 300, 42, 100, "temperature"),
    (4, None, 3, 130, 38, 42, "temperature"),
    (7, 30, 1, 150, 50, 20, "temperature"),
}


def test_big_changes(profiles):
    rows = C.big_changes_report(profiles).collect()
    assert len(rows) == 6
    assert set(map(tuple, rows)) == EXPECTED_CHANGES


def test_changes_paths_agree(inputs, profiles, monkeypatch):
    plain = sorted(map(tuple, C.big_changes_report(profiles).collect()), key=repr)
    flat = C.changes_from_readings(M.phase_readings(*inputs))
    assert sorted(map(tuple, flat.collect()), key=repr) == plain
    monkeypatch.setattr(C, "LONG_SERIES", 2)  # so that series are split
    for width in (1, 60, 3600):
        assert sorted(map(tuple, C.big_changes_report(profiles, bucket_seconds=width).collect()), key=repr) == plain


def points_of(profiles, *measures):
    return C.all_measure_points(P.profile_phases(profiles), measures)


def test_each_measure_alone_gives_the_report(profiles):
    measures = ("temperature", "ac_current_rms", "ac_voltage_rms")
    alone = [tuple(r) for m in measures for r in C.changes_from_points(points_of(profiles, m)).collect()]
    assert sorted(alone, key=repr) == sorted(map(tuple, C.big_changes_report(profiles).collect()), key=repr)


def test_margin_laws(profiles):
    paired = C.previous_value(points_of(profiles, "ac_current_rms"))
    counts = [C.relative_change_anomalies(paired, m).count() for m in (-1.0, 0.05, 0.2, 0.5, 2.0)]
    assert counts == sorted(counts, reverse=True)
    nonzero = paired.where("var_value IS NOT NULL AND var_value <> 0").count()
    assert counts[0] == nonzero


def test_exact_ten_percent_is_not_symmetric(spark):
    rows = [(1, 1, 1, 1, 110), (1, 1, 1, 2, 100), (2, 1, 1, 1, 90), (2, 1, 1, 2, 100)]
    points = spark.createDataFrame(rows, "id long, charger_id long, phase_id long, sensor_time long, var_value long")
    flagged = C.relative_change_anomalies(C.previous_value(points), 0.1).collect()
    assert [(r.id, r.previous_value) for r in flagged] == [(1, 110)]


def test_repeated_session_row_doubles_points(spark):
    status = status_df(spark)
    doubled = sessions_df(spark, SESSIONS + [SESSIONS[0]])
    prof = P.session_profiles(doubled, status)
    assert prof.count() == 4
    row = prof.where("id = 1").first()
    assert row.charge_profile[2].ac_current_rms == [[100, 10], [100, 10], [150, None], [150, None], [200, 20], [200, 20]]
    assert row.charge_profile[1].avg_temperature == pytest.approx(310 / 3)


def test_corrected_session_gives_two_profiles(spark):
    status = status_df(spark)
    corrected = sessions_df(spark, SESSIONS + [(1, 10, 999, 100, 200)])
    prof = P.session_profiles(corrected, status)
    assert prof.where("id = 1").count() == 2
    assert set(map(tuple, C.big_changes_report(prof).distinct().collect())) == EXPECTED_CHANGES


def test_null_phase_id_fails(spark):
    status = status_df(spark, [(1, 10, [(None, 1, 1, 1)], 150)])
    with pytest.raises(Exception, match="NULL_MAP_KEY|null"):
        P.session_profiles(sessions_df(spark), status).collect()


def test_unmatched_sessions_and_readings(inputs):
    unmatched = {r.id: r.matched_reports for r in M.unmatched_sessions(*inputs).collect()}
    assert unmatched == {3: 2, 5: 0, 6: 0, 8: 0}
    readings = sorted(r.id for r in M.unmatched_readings(*inputs).collect())
    assert readings == [1, 6]


def test_repartitioning_changes_nothing(inputs):
    sessions, status = inputs
    base = sorted(map(repr, P.flatten_profiles(P.session_profiles(sessions, status)).collect()))
    again = P.flatten_profiles(P.session_profiles(sessions.repartition(3), status.repartition(5, "id")))
    assert sorted(map(repr, again.collect())) == base
