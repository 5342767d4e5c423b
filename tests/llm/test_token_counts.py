"""Incrementally maintained token totals match a full recount."""

import os
from collections import defaultdict

import pytest
import sentencepiece
import tokenizers

from jobatlas.llm.token_counts import TokenLedger
from jobatlas.llm.tokenizer_files import TokenizerFile
from jobatlas.sources import files
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents, make_documents


@pytest.fixture(scope="module")
def ranks(spark):
    return TokenizerFile(spark, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count_tokens():
    """Return a reference token counter that uses the same vocabulary with Hugging Face tokenizers."""
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def compute_expected_counts(rows, version, count_tokens):
    groups = defaultdict(list)
    for row in rows:
        groups[version, row["source"], row["lang"]].append(row["text"] or "")
    return {
        key: (len(texts), sum(map(count_tokens, texts)), len("".join(texts).encode()))
        for key, texts in groups.items()
    }


def totals(ledger):
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_tiktoken_and_json_formats_give_same_counts(spark, ranks, count_tokens):
    texts = [
        None,
        "",
        "Hello <|endoftext|> 🚀",
        "a" + " " * 1_200_000 + "b\n" + "\n" * 20_000,
    ]
    json_tokenizer = TokenizerFile(spark, "byte_bpe_50k.json")
    counts = (
        documents(spark, make_documents(texts))
        .select(ranks.count("text"), json_tokenizer.count("text"))
        .collect()
    )
    assert counts == [(count_tokens(text or ""),) * 2 for text in texts]
    with pytest.raises(ValueError):
        TokenizerFile(spark, "README.md")


def test_inserts_updates_deletes_and_replays(
    spark, ledger, ranks, count_tokens, hot_keys
):
    assert totals(ledger) == {}
    assert ledger.commit(
        "day 1",
        ranks,
        documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, document(1, "short"), document(1, "the longer one")],
        ),
    )
    expected_rows = [
        *EDGE_CASE_DOCUMENTS[:8],
        *EDGE_CASE_DOCUMENTS[9:],
        document(1, "the longer one"),
    ]
    assert totals(ledger) == compute_expected_counts(
        expected_rows, ranks.version, count_tokens
    )

    upserts = [
        document(-4, "Word", "de", "books"),
        document(-6, "cut down"),
        document(2, "new"),
        document(-7, "back"),
    ]
    deletes = make_documents([None] * 3, first=-3) + [
        document(-7, None),
        document(99, None),
        document(None, None),
    ]
    assert ledger.commit(
        "day 2", ranks, documents(spark, upserts), deletes=documents(spark, deletes * 2)
    )
    ledger.compact()
    assert ledger.entries().filter("n_documents < 0").isEmpty()
    assert not ledger.commit("day 1", ranks, documents(spark, EDGE_CASE_DOCUMENTS))
    assert ledger.commit("day 3", ranks, documents(spark, []))
    assert totals(ledger) == compute_expected_counts(
        [EDGE_CASE_DOCUMENTS[4], *expected_rows[7:], *upserts],
        ranks.version,
        count_tokens,
    )

    grand_totals = ledger.rollups().filter("all_sources and all_langs").collect()
    assert [row.n_tokens for row in grand_totals] == [
        sum(row.n_tokens for row in ledger.entries().collect())
    ]


def test_tracks_totals_per_tokenizer_version(spark, ledger, ranks, count_tokens):
    sp_tokenizer = TokenizerFile(spark, "piece_bpe_32k.model")
    sp_model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    before = make_documents(["stays the same", "old words", "goes"])
    after = make_documents(["stays the same", "new wording"])
    ledger.commit("first", ranks, documents(spark, before))
    ledger.commit(
        "second",
        sp_tokenizer,
        documents(spark, after),
        deletes=documents(spark, before[2:]),
    )
    expected_sp_counts = compute_expected_counts(
        after, sp_tokenizer.version, lambda text: len(sp_model.encode(text))
    )
    assert (
        totals(ledger)
        == compute_expected_counts(before[:1], ranks.version, count_tokens)
        | expected_sp_counts
    )


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, ledger, ranks, count_tokens, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    rows = make_documents(["one", "two"])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(files, "touch", crash)
        ledger.commit("only", ranks, documents(spark, rows))
    assert totals(ledger) == {}
    assert ledger.commit("only", ranks, documents(spark, rows))
    assert totals(ledger) == compute_expected_counts(rows, ranks.version, count_tokens)
