"""The whole corpus pipeline over a small made-up table."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from reelsift.llm.byte_pairs import TOKENIZER_FILE


def test_stages_drop_copies_and_junk_and_keep_the_rest(spark, scratch_dir):
    """Made-up documents; the address and the card number are invented."""
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(900)]
    # Each language has words of its own, as the mix follows what the texts look like.
    own = {"fr": words[:300], "en": words[300:]}
    lang = lambda i: "fr" if i % 6 == 0 else "en"
    texts = {i: " ".join(rng.choices(own[lang(i)], k=rng.randrange(90, 130))) for i in range(60)}
    texts[5] += " write to jane.roe@example.org or pay with 4111 1111 1111 1111 today"
    clean = set(texts)
    texts |= {100: texts[7], 101: texts[8] + " again", 102: "spam " * 200, 103: "short", 104: "", 105: None}
    rows = [(i, t, lang(i), "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")

    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in found} == clean
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for r in found:
        text = tokenizer.decode(r.token_ids, skip_special_tokens=False)
        if r.doc_id == 5:
            assert text.startswith(texts[5][:200]) and "jane" not in text and "4111" not in text
        else:
            assert text == texts[r.doc_id]
    # The scarcer language is repeated, the other one is not.
    assert sum(r.lang == "fr" for r in found) > 10 and sum(r.lang == "en" for r in found) == 50
