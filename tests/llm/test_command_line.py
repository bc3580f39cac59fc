from forumpulse.llm.__main__ import main
from forumpulse.llm.token_files import TokenReader
from tests.llm.corpus import documents, token_ids, tokenizer_path


def test_commands_write_their_results(spark, tmp_path):
    documents(spark, [(5, "Hello  there")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for command in ("tokenize", "fingerprint"):
        path_args = ["--data", str(tmp_path), "--output", f"{tmp_path}/{command}"]
        main([command, *path_args, "--tokenizer", tokenizer_path("byte_bpe_50k.json")])
    assert TokenReader(f"{tmp_path}/tokenize").get(5).tolist() == token_ids(
        "Hello  there", "byte_bpe_50k.json"
    )
    assert spark.read.parquet(f"{tmp_path}/fingerprint").first().doc_id == 5
