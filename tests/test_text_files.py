"""Jobs run on tables imported from text files."""

from __future__ import annotations

from pathlib import Path

import pytest

from valence.plans import corpus_jobs, status_jobs
from valence.sources.text_files import import_text_files


def test_train_from_text_files(spark, scratch):
    # Made-up corpus: "great" marks one class and "dull" the other, each with one exception.
    root = Path(scratch, "text_files")
    (root / "corpora" / "007").mkdir(parents=True)
    files = {"corpora/007/train-pos.txt": "great film\ngreat the end\ndull start\n", "corpora/007/train-neg.txt": "dull film\ndull the end\ngreat start\n",
             "corpora/007/test-pos.txt": "great\n", "corpora/007/test-neg.txt": "dull\n", "corpora/007/unsup.txt": "unused\n",
             "good.txt": "; comment\ngreat\n", "bad.txt": "dull\n", "stops.txt": "the\n"}
    for name, text in files.items():
        (root / name).write_text(text)
    given = [str(root / name) for name in ("tables", "corpora", "good.txt", "bad.txt", "stops.txt")]
    tables = import_text_files(spark, *given)
    result = corpus_jobs.bernoulli_nb_evaluation(spark, tables).collect()
    assert [(r["corpus"], r["accuracy"]) for r in result] == [("007", 1.0)]
    assert {tuple(r) for r in status_jobs.lexicon_load(spark, tables).select("polarity", "word").collect()} == {("positive", "great"), ("negative", "dull")}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        import_text_files(spark, *given)
