"""Tests for scoring stream initialization before the first micro-batch."""

from __future__ import annotations

from unittest.mock import Mock

from dockline.streaming import scoring


def test_library_is_shipped_before_any_batch_creates_scratch_space(monkeypatch):
    call_recorder = Mock()
    for name in ("load_model", "Choices", "ship_library", "publish_batches"):
        monkeypatch.setattr(scoring, name, getattr(call_recorder, name))
    scoring.score_scenario_stream(Mock(), Mock(), "model", "output")
    assert [name for name, _, _ in call_recorder.mock_calls][-2:] == [
        "ship_library",
        "publish_batches",
    ]
