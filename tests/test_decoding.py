"""Tests comparing bus payload decoding with Python's JSON parser. The malformed payloads are synthetic."""

import json

from tests.builders import START, frame
from wattwake.plans.bus.decoding import decode_messages

ENTRIES = [
    '{"Value":51.3,"Text":"51.30V"}',
    ' { "Value" : -9e-05 }\n',
    '{"Value":123456789012345678901234567890}',
    '{"Value":0.1234567890123456789}',
    '{"Value":1e999}',
    '{"Value":[ ]}',
    '{"Value":null,"Text":null}',
    '{"Value":"12","Text":12}',
    '{"Value":"[]"}',
    '{"Value":"NaN"}',
    '{"Value":"","Text":""}',
    '{"Value":true}',
    '{"Value":["s\\"x",{"s":"\\\\"}]}',
    '{"Value":{}}',
    '{"V\\u0061lue":1,"Text":"船尾 \\ud83d\\udea4"}',
    '{"Value":1,"Text":"a","Value":2,"Text":3}',
    '{"value":1}',
    '{"Text":"x"}',
    '"{\\"Value\\":1}"',
    '[{"Value":1}]',
    "{}",
    "null",
    "7",
    "",
    '{"Value":1',
    '{"Value":1}x',
    '{"Value":1}]',
    '{"Value":1},{"end":0}',
    '{"Value":1,}',
    '{"Value":NaN}',
    '{"Value":01}',
    '{"Value":1.}',
    '{"Value":+1}',
    '{"Value":1, 12 :2}',
    '{"Value":"5s"}',
    '{"Value":[1.50,-2e3,"7s"]}',
    "{'Value':1}",
    '{"Value":"a\tb"}',
]


def reject(constant: str) -> None:
    raise ValueError(constant)


def reference_entries(signal: str, path: str, payload: str) -> dict:
    try:
        document = json.loads(payload, parse_constant=reject)
    except ValueError:
        return {}
    entries = (
        {path: document}
        if signal == "PropertiesChanged"
        else document if path == "/" else {}
    )
    items = entries.items() if isinstance(entries, dict) else ()
    return {
        key: entry
        for key, entry in items
        if isinstance(entry, dict) and "Value" in entry
    }


def test_decoded_entries_match_json_module(spark):
    signals = [("PropertiesChanged", "/Soc", entry) for entry in ENTRIES]
    signals += [
        ("ItemsChanged", "/", f'{{"/a":{{"Value":0}},"/b":{{"Value":5}},"/a":{entry}}}')
        for entry in ENTRIES
    ]
    signals += [
        ("ItemsChanged", "/Soc", '{"/a":{"Value":0}}'),
        ("ItemsChanged", "/", '{"":{"Value":0}}'),
    ]
    messages = [(n, 1, START, ":1.1", *signal) for n, signal in enumerate(signals)]
    expected = {
        (n, path): entry
        for n, signal in enumerate(signals)
        for path, entry in reference_entries(*signal).items()
    }

    decoded = decode_messages(
        frame(spark, messages, "bus_messages").repartition(1)
    ).collect()
    assert sorted((row.message_id, row.path) for row in decoded) == sorted(expected)
    for row in decoded:
        entry = expected[row.message_id, row.path]
        value, text = entry["Value"], entry.get("Text")
        assert row.value == (
            float(value) if type(value) in (int, float) else None
        ), entry
        assert row.is_invalid == (value in (None, [])), entry
        assert row.sent_text == (text if isinstance(text, str) else None), entry
        text_candidates = [
            candidate
            for candidate in (text, row.is_invalid and "None", value)
            if isinstance(candidate, str)
        ]
        assert (
            row.shown_text == text_candidates[0]
            if text_candidates
            else json.loads(row.shown_text) == value
        ), entry
