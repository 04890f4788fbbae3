"""The command-line runner converts parameters and runs the named job."""

from __future__ import annotations

from careledger.__main__ import _value


def test_parameter_values():
    assert _value("2024") == 2024
    assert _value("0.8") == 0.8
    assert _value("true") is True and _value("None") is None
    assert _value("東京都") == "東京都"
