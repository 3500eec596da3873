"""Test that every command handles empty source tables."""

import inspect
from functools import partial

import pytest

from tests.support import write_source_tables, run_concurrently, get_selected_parameters
from tillstar import cli
from tillstar.jobs import churn, publish, sales_to_churn
from tillstar.plans import churn_model, key_skew

MODULES_REQUIRING_TWO_CLASSES = {
    churn.__name__,
    sales_to_churn.__name__,
    churn_model.__name__,
}
COMMANDS = [
    command
    for command in cli.discover_commands()
    if "source" in inspect.signature(command).parameters
]
COMMANDS.remove(publish.publish_warehouse)
FIXED_ROW_COUNTS = {publish.rehearse_publishing: 70, key_skew.load_test_skew_tiers: 800}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict:
    empty_source = write_source_tables(tmp_path_factory.mktemp("empty"), {})

    def check_command(command, session) -> None:
        if (
            command.__module__ in MODULES_REQUIRING_TWO_CLASSES
            and command is not churn.standardize_features
        ):
            with pytest.raises(ValueError, match="two classes"):
                command(session, empty_source)
        elif command in FIXED_ROW_COUNTS:
            assert (
                command(session, empty_source).filter("row_count = 0").count()
                == FIXED_ROW_COUNTS[command]
            )
        else:
            # Only per-table or per-key-column summaries return rows for empty input.
            assert len(command(session, empty_source).collect()) <= 6

    commands = [
        params["command"] for params in get_selected_parameters(request, test_no_rows)
    ]
    return run_concurrently(
        spark, {command: partial(check_command, command) for command in commands}
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_no_rows(outcomes, command):
    outcomes[command].result()
