"""CLI tests against a small warehouse built by the CLI itself. The malformed line is synthetic."""

import pytest
from starmill.jobs.run import run_stages
from tests import samples
from tests.comparison import rows
from tests.samples import line, make_message


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return samples.write_inputs(
        tmp_path_factory.mktemp("inputs"),
        landed_reviews=samples.EDGE_CASE_REVIEWS,
        topic_messages=[make_message(0, line("e1", "u1", helpful_vote=0))],
        product_titles=[{"product_id": "p1", "title": "Kettle"}],
    )


@pytest.mark.parametrize(
    ("stages", "incrementally", "error"),
    [
        (["platinum"], False, ValueError),
        (["gold"], True, ValueError),
        (["gold"], False, LookupError),
    ],
)
def test_run_stages_raises_on_invalid_stages_or_missing_input(
    warehouse, stages, incrementally, error
):
    with pytest.raises(error):
        run_stages(warehouse, stages, incrementally=incrementally)
