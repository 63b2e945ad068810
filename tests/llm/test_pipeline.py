"""Pipeline tests on a synthetic corpus, where any word starting with "grok" counts as toxic."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.scratch import materialize_with_stats
from tests.comparison import assert_same_rows
from tests.llm.rows import generate_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_inputs(spark, data_dir, rows, toxic_ids):
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, *_ in rows]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = set(range(0, 200, 4))
    long_text = generate_text(0, 20_000)
    texts = {
        n: generate_text(n + 1, 50) + f" grok{generate_text(n, 1)}" * (n in toxic_ids)
        for n in range(200)
    }
    texts |= {
        200: texts[1],
        201: long_text,
        202: long_text.replace(" ", "\n"),
        203: None,
        204: "",
    }
    rows = [
        (n, text, ["en", None][n % 2], f"src{n % 7}", None) for n, text in texts.items()
    ]
    rows += [rows[2], (None, generate_text(999, 50), "en", None, 0)]
    data_dir = write_inputs(spark, tmp_path, rows, toxic_ids)

    documents_df = table(spark, DOCUMENT_SCHEMA, rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        documents_df = materialize_with_stats(
            stage(
                spark,
                with_conflicting_columns(documents_df, "domain", "score"),
                data_dir,
            )
        )
        outputs[name] = documents_df.collect()

    expected = [row for row in rows if row[0] not in toxic_ids]
    assert_same_rows(outputs["toxicity"], expected)
    expected = [row for row in set(expected) if row[0] not in (1, 203)]
    assert_same_rows(outputs["exact_dedup"], expected)
    assert_same_rows(
        outputs["simhash_near_dedup"], [row for row in expected if row[0] != 202]
    )
    assert set() < set(outputs["mixing"]) < set(outputs["simhash_near_dedup"])

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected_chunks = []
    for row in outputs["mixing"]:
        ids = np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            tokens = ids[start : start + 2048]
            expected_chunks.append(
                (row.doc_id, start, len(tokens), zlib.crc32(tokens), len(ids))
            )
    assert_same_rows([chunk[:5] for chunk in outputs["packing"]], expected_chunks)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], set())).collect()
        == []
    )
