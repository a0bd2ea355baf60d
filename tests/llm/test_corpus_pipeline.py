"""End-to-end tests that each stage's filtering and edits propagate to the packed sequences."""

import numpy as np

from corpus_pipeline import STAGES, run
from tests.llm.made_up import create_df, generate_text, with_conflicting_columns
from tests.llm.test_languages import SYLLABLES
from tests.llm.test_token_files import make_reference_encoder
from tripmart.llm.queries import WORD_VOCABULARY
from tripmart.llm.tokenizing import resolve_tokenizer_path
from tripmart.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_drops_invalid_and_duplicate_documents_and_keeps_clean_ones(spark):
    langs = dict(enumerate([*SYLLABLES] * 20))
    texts = {
        doc_id: generate_text(doc_id, 400, SYLLABLES[lang])
        for doc_id, lang in langs.items()
    }
    unique_text = generate_text(80, 200, SYLLABLES["xa"]) + "|"
    passage = texts[3][:400]
    texts |= {
        60: generate_text(81, 30_000, SYLLABLES["xa"]),
        None: generate_text(82, 90, SYLLABLES["xa"]),
    }
    drops_by_stage = [
        {100: None, 101: "", 102: "12 34 !!", 103: generate_text(1, 80, "λο γο σα")},
        {110: texts[0], 111: texts[60] + " an"},
        {120: passage},
    ]
    expected = (
        texts
        | {130: unique_text + passage}
        | drops_by_stage[0]
        | drops_by_stage[1]
        | drops_by_stage[2]
    )
    input_rows = [
        (doc_id, text, langs.get(doc_id), None, text and len(text) or 0)
        for doc_id, text in expected.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        create_df(spark, [*input_rows, input_rows[5]], DOCUMENTS_SCHEMA)
    )

    for (name, stage), dropped in zip(STAGES, drops_by_stage):
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        }
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == expected.keys()
        )
    expected[130] = unique_text
    assert docs_df.count() == len(expected)
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.removed) == (
            expected[row.doc_id],
            len(row.text),
            "mine",
        )

    tokens_by_doc = {}
    encode = make_reference_encoder(resolve_tokenizer_path(WORD_VOCABULARY))
    for piece in STAGES[-1][1](spark, docs_df, "unused").orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    assert tokens_by_doc == {doc_id: encode(text) for doc_id, text in expected.items()}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run(spark, str(tmp_path)).isEmpty()
