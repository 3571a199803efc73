"""Tests for the bus monitor jobs: hand-computed cases, plus scale tests for monitor lists and connections."""

import random

from pyspark.sql import functions as F

from tests.builders import at, frame, collect_tuples
from tests.executions import executed, metric_totals
from wattwake.plans.bus import changes, lookups, services
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.monitor import monitored_changes
from wattwake.plans.logger import cache
from wattwake.plans.logger.runs import get_accepted_runs

BATTERY = "com.example.battery.a"
SPARE = "com.example.battery.b"
CONFIG = MonitorConfig(
    {
        "com.example.battery": {"/Soc": "soc", "/Volts": "voltage", "/Alarm": None},
        "com.example.settings": {"/X": None},
    },
    ("com.example.battery.test",),
)


def event(
    event_id: int, second: float, service: str, owner: str, items: dict | None = None
) -> tuple:
    scan_items = items and [
        {"path": path, "value": value}
        for path, value in {"/DeviceInstance": 1.0, **items}.items()
    ]
    return event_id, 1, at(second), service, "", owner, scan_items


def change(
    change_id: int,
    second: float,
    path: str,
    value: float | None,
    service: str = BATTERY,
) -> tuple:
    return change_id, 1, at(second), at(second), service, path, value, None


def test_service_admission_edge_cases(spark):
    cases = [
        (event(0, 0, BATTERY, ":1", {"/DeviceInstance": -2.9}), "admitted", -2),
        (
            event(1, 0, "com.example.settings", ":1", {"/DeviceInstance": None}),
            "admitted",
            0,
        ),
        (
            event(2, 0, BATTERY, ":1", {"/DeviceInstance": float("nan")}),
            "no_instance",
            None,
        ),
        (event(3, 0, BATTERY, ":1"), "scan_failed", None),
        (event(4, 0, "com.example.batterypack", ":1"), "unknown_class", None),
        (event(5, 0, "com.example.battery.tester", ":1"), "ignored", None),
        (event(6, 0, "com.example.battery.test", ""), "vanished", None),
    ]
    admission_df = services.with_admission(
        frame(spark, [case[0] for case in cases], "service_events"), CONFIG
    )
    outcomes = collect_tuples(
        admission_df, "service_event_id", "outcome", "device_instance"
    )
    assert [row[1:] for row in outcomes] == [case[1:] for case in cases]


def test_uptime_counts_closed_connections_and_dropouts_of_up_to_five_minutes(spark):
    history = [
        (0, ":1"),
        (0, ":1"),
        (100, ""),
        (400, ":2"),
        (450, ":3"),
        (500, ""),
        (801, ":4"),
    ]
    rows = [
        event(n, second, BATTERY, owner) for n, (second, owner) in enumerate(history)
    ]
    events_df = frame(spark, rows, "service_events")
    assert collect_tuples(services.compute_uptime(events_df)) == [
        (1, BATTERY, 4, 2, 150, 1, 1, at(801), True)
    ]


def test_failed_lookups_return_default_with_reason_and_invalid_values_count_as_seen(
    spark,
):
    events_df = frame(
        spark, [event(1, 10, BATTERY, ":1", {"/Soc": 80.0})], "service_events"
    )
    signals_df = frame(
        spark,
        [change(1, 9, "/Alarm", 1.0), change(2, 20, "/Volts", None)],
        "value_changes",
    )
    failing_requests = [
        (9, BATTERY, "/Soc"),
        (30, BATTERY, "/Other"),
        (30, BATTERY, "/Alarm"),
        (20, BATTERY, "/Volts"),
    ]
    rows = [
        (n, 1, at(second), *lookup_key, 1000.0)
        for n, (second, *lookup_key) in enumerate(
            [*failing_requests, (10, BATTERY, "/Soc")]
        )
    ]
    results = collect_tuples(
        lookups.resolve_requests(
            frame(spark, rows, "value_requests"), signals_df, events_df, CONFIG
        )
    )
    assert [row[2] for row in results] == [
        "no_service",
        "not_monitored",
        "never_seen",
        "invalid",
        "found",
    ]
    assert [row[3] for row in results] == [1000, 1000, 1000, 1000, 80]
    availability = collect_tuples(
        lookups.path_availability(signals_df, events_df, CONFIG),
        "path",
        "in_scan",
        "signals",
        "seen",
    )
    assert availability == [
        ("/Alarm", False, 0, False),
        ("/Soc", True, 0, True),
        ("/Volts", False, 1, True),
    ]


def test_cache_starts_with_first_valid_value_and_reconnect_never_overwrites_with_null(
    spark,
):
    scans = [
        event(1, 0, BATTERY, ":1", {"/Soc": 80.0, "/Volts": 50.0}),
        event(2, 5, SPARE, ":2", {"/Soc": 70.0, "/Volts": None}),
    ]
    events_df = frame(spark, scans, "service_events")
    signals_df = frame(
        spark,
        [change(1, 10, "/Soc", None), change(2, 11, "/Volts", 51.0)],
        "value_changes",
    )
    runs_df = get_accepted_runs(
        frame(spark, [(1, 1, at(10), at(99), True, None, None, None)], "logger_runs")
    )
    initial_df = cache.get_initial_values(
        runs_df,
        lookups.monitored_signals(signals_df, CONFIG),
        events_df,
        CONFIG,
        signals_df,
    )
    assert collect_tuples(initial_df, "code", "service", "value") == [
        ("soc", SPARE, 70),
        ("voltage", BATTERY, 50),
    ]
    refreshes_df = cache.compute_reconnect_refreshes(
        signals_df, events_df, CONFIG
    ).where(F.col("service") == SPARE)
    assert collect_tuples(refreshes_df, "code", "value_before", "value_after") == [
        ("soc", 80, 70),
        ("voltage", 50, 50),
    ]


def test_monitored_changes_can_include_display_text(spark):
    payloads = [
        '{"Value":80,"Text":"same"}',
        '{"Value":79,"Text":"79 %"}',
        '{"Value":[]}',
    ]
    rows = [
        (n, 1, at(n), ":1", "PropertiesChanged", "/Soc", payload)
        for n, payload in enumerate(payloads)
    ]
    events_df = frame(
        spark, [event(1, 0, BATTERY, ":1", {"/Soc": 80.0})], "service_events"
    )
    actual_df = monitored_changes(
        frame(spark, rows, "bus_messages"), events_df, CONFIG, with_text=True
    )
    assert collect_tuples(actual_df, "message_id", "sent_text", "shown_text") == [
        (1, "79 %", "79 %"),
        (2, None, "None"),
    ]


def test_table_and_expression_routing_handle_large_monitor_lists(spark):
    entries = [
        (f"a.b.c{n // 2}", f"/{n}", f"code{n}" if n % 4 else None, None)
        for n in range(5000)
    ]
    config_dfs = frame(spark, entries, "monitor_list"), frame(
        spark, [(f"a.b.c{n}.x",) for n in range(300)], "prefix string"
    )
    expected = {
        ("a.b.c2499.y", "/4999"): ("logged", "code4999"),
        ("a.b.c2498", "/4996"): ("no_code", None),
        ("a.b.c2498", "/4999"): ("unknown_path", None),
        ("a.b.c2500", "/1"): ("unknown_class", None),
        ("a.b.c299.xy", "/599"): ("ignored", None),
    }
    signals_df = frame(
        spark,
        [change(n, 0, path, 1.0, name) for n, (name, path) in enumerate(expected)],
        "value_changes",
    )
    config = MonitorConfig.from_tables(*config_dfs)
    expression_routed_df = signals_df.withColumns(
        {"outcome": config.outcome(), "code": config.logged_code()}
    )
    for routed_df in (
        changes.route_changes(signals_df, *config_dfs),
        expression_routed_df,
    ):
        assert {
            row[:2]: row[2:]
            for row in collect_tuples(routed_df, "service", "path", "outcome", "code")
        } == expected


def test_sender_resolution_scales_near_linearly_with_many_services_on_one_connection(
    spark,
):
    service_count, rng = 20_000, random.Random(1)
    disconnect_times = rng.sample(
        range(service_count, 2 * service_count), service_count
    )
    history = [event(n, n, f"s{n}", ":1") for n in range(service_count)]
    history += [
        event(service_count + n, second, f"s{n}", "")
        for n, second in enumerate(disconnect_times)
    ]
    events_df = frame(spark, history, "service_events")
    message_times = sorted(
        rng.sample(range(-5, 2 * service_count), 200) + [2 * service_count]
    )
    messages_df = frame(
        spark, [(n, 1, at(n), ":1", "", "", "") for n in message_times], "bus_messages"
    )
    with executed(spark) as plan_nodes:
        with_owner_df = services.with_sender_owner(messages_df, events_df, messages_df)
        resolved = collect_tuples(
            with_owner_df.select("message_id", "owner.service_event_id")
        )
    assert resolved == [
        (
            t,
            max(
                (n for n in range(service_count) if n <= t < disconnect_times[n]),
                default=None,
            ),
        )
        for t in message_times
    ]
    assert service_count < max(metric_totals(plan_nodes, "")) < 40 * service_count
