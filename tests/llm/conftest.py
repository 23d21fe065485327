"""Fixtures for the corpus operator tests."""

import pytest

from callsweep.sinks.workspace import Workspace
from tests.llm.corpus import assert_native_plan


@pytest.fixture
def only_native_steps(monkeypatch: pytest.MonkeyPatch) -> None:
    """Run ``assert_native_plan`` on every intermediate DataFrame that an operator materializes."""
    original_keep = Workspace.keep

    def keep_with_plan_check(workspace, df):
        assert_native_plan(df)
        return original_keep(workspace, df)

    monkeypatch.setattr(Workspace, "keep", keep_with_plan_check)
