"""Token counts against the tokenizer run on whole texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from claimforge.llm.queries import table
from claimforge.llm.token_counts import count_tokens
from tests.llm.rows import ODD_TEXTS, by_id, documents, prose

TEXTS = ODD_TEXTS + [
    prose(1, 3000), "It's the dog's <|endoftext|>tail<|endoftext|> and́ ́x", "ΟΔΥΣΣΕΥΣ ΣΑΣ", "日本語 の 文 🙂🙂", " a  b \n\n c\t",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_whole_texts(spark, small_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    texts = TEXTS + [r.text for r in table(spark, small_dir, "documents").select("text").limit(150).collect()]
    got = by_id(count_tokens(documents(spark, texts), path, max_tokens=1000))
    for i, text in enumerate(texts):
        wanted = len(whole.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes) == (wanted, len((text or "").encode())), text
        assert got[i].over_limit == (wanted > 1000)
