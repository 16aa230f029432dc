"""End-to-end tests for the training-data CLI commands."""

from __future__ import annotations

import pytest

from linemill.cli import main
from linemill.llm import commands
from linemill.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("drop-repetitive --min-words 25", 2),
        ("remove-passages --reference {source} --min-words 20", 4),
        ("score-quality {source}", 4),
        ("score-toxicity {source} --prior 0.5", 4),
        ("search {source} -k 2", 8),
        ("mix a=1,0 --budget 2", 8),
        ("pack {tokenizer} --capacity 512", 1),
    ],
)
def test_command_writes_output_and_fails_if_target_exists(
    spark, tmp_path, command, n_rows
):
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    df = documents(spark, [(n, generate_text(n, 10 * n), "a") for n in range(1, 5)])
    df.selectExpr(
        "doc_id", "text", "source", "doc_id query_id", "1 label"
    ).write.parquet(source)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    name, *options = command.format(source=source, tokenizer=tokenizer_path).split()

    assert [main([name, source, target, *options], [commands]) for _ in range(2)] == [
        0,
        1,
    ]
    assert spark.read.parquet(target).count() == n_rows
