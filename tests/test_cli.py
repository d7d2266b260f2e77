import inspect

import pytest

from basketmill.cli import build_parser, main
from tests.helpers import collect_counts

COMMANDS = [
    "prepare in out",
    "mine in out",
    "sweep in name",
    "tagged-sweep in out name",
    "baseline-sweep products in out",
    "resumable-sweep in out",
    "exact in",
    "compare one other",
    "study in out",
    "timing in out",
    "speedup in out",
    "agree in out",
    "prepare-files in out",
    "ingest-features in out x y",
    "ingest-summaries in out report",
    "validate in cuts out",
    "count in out",
    "from-counts in",
    "merge-load in out 2025-01-01",
    "revise in out monday",
    "upsert-runs in out monday",
    "weekly-cuts in out monday recorded_at",
    "stream frequent in out",
    "query frequent_itemsets in",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    arguments = vars(build_parser().parse_args(command.split()))
    del arguments["command"]
    inspect.signature(arguments.pop("job")).bind("session", **arguments)


def test_rejects_output_path_equal_to_input_path(capsys):
    with pytest.raises(SystemExit):
        main(["mine", "data/baskets", "data/baskets/"])
    assert "a path of its own" in capsys.readouterr().err


def test_stream_command_processes_available_files(spark, tmp_path, capsys):
    input_df = spark.sql("VALUES (1L, 2, array('new')), (1L, 1, array('old'))")
    input_df.toDF("tid", "revision", "items").write.parquet(f"{tmp_path}/in")
    main(["stream", "upsert", f"{tmp_path}/in", f"{tmp_path}/out"])
    stdout = capsys.readouterr().out
    assert "[new]" in stdout and "[old]" not in stdout


def test_end_to_end_from_feature_csv_to_miner_comparison(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("label,x,y\n1,1,5\n0,2,5\n1,3,7\n0,4,7\n")
    encoded_path = f"{tmp_path}/collision_transactions.parquet"
    for command in (
        f"prepare {tmp_path}/in.csv {encoded_path} --exclude label --bins 2",
        f"mine {encoded_path} {tmp_path}/itemsets --min-sup 0.5",
        f"sweep {encoded_path} demo --supports 0.5 --summary-path {tmp_path}/one_pass.csv",
        f"baseline-sweep Collisions {tmp_path} {tmp_path} --supports 0.5",
        f"compare {tmp_path}/one_pass.csv {tmp_path}/collisions.csv",
    ):
        main(command.split())
    itemsets_df = spark.read.parquet(f"{tmp_path}/itemsets")
    assert collect_counts(itemsets_df.where("k = 2")) == {
        ("x_q0", "y_q0"): 2,
        ("x_q1", "y_q1"): 2,
    }
    assert "|    0.5|        2|" in capsys.readouterr().out.split("speedup")[-1]
