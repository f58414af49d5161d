import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm import jobs, texts, tokens
from tests.llm.building import EDGE_CASE_TEXTS, generate_text


def test_configure_text_batches_preserves_session_overrides(spark):
    session = spark.newSession()
    overridden_key, unset_key = texts.TEXT_BATCH_SETTINGS
    session.conf.set(overridden_key, "77")
    texts.configure_text_batches(session)
    assert session.conf.get(overridden_key) == "77"
    assert session.conf.get(unset_key) == texts.TEXT_BATCH_SETTINGS[unset_key]


def test_coalesce_batches_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(texts, "GATHERED_BYTES", 40)
    batches = (pa.record_batch({"no": [i, i + 1]}) for i in range(0, 14, 2))
    tables = [table["no"].to_pylist() for table in texts.coalesce_batches(batches)]
    assert tables == [[0, 1, 2, 3, 4, 5], [6, 7, 8, 9, 10, 11], [12, 13]]
    assert list(texts.coalesce_batches(iter([]))) == []


def test_encoder_matches_tokenizer_on_chunked_arrays():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE).read_text(
        "utf-8"
    )
    chunks = [
        EDGE_CASE_TEXTS[1:9],
        [""],
        [],
        [generate_text(i, 20) for i in range(600)],
        ["Two, words."],
    ]
    column = pa.chunked_array(chunks, pa.string())
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = tokenizer.encode_batch(column.to_pylist(), add_special_tokens=False)
    actual = tokens.Encoder(tokenizer_json).encode(column)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        enc.ids for enc in expected
    ]
