"""Remove passages that already occur in an earlier document.

Seeds are runs of ``SEED`` words. Of the seeds in each window of ``LENGTH``
words, winnowing picks the one with the least hash as the window's anchor, so
equal windows have equal anchors wherever they stand. Documents meet on shared
anchors; around those only, matches are extended window by window in both
directions, and neighbouring matched windows make up one maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.llm.document_ids import with_distinct_ids
from careweave.llm.words import hash_words, sequence_hashes, text_bytes, text_groups, whole_runs

LENGTH = 13
SEED = 6


def window_anchors(words: np.ndarray, length: int = LENGTH, seed: int = SEED) -> np.ndarray:
    """Least seed hash in each window of ``length`` words, by the window's first word."""
    least = sequence_hashes(words, seed)
    reach, wanted = 1, length - seed + 1
    while reach < wanted and len(least):
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _rows(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _doc_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each document, combined within a batch.

    An anchor that several documents of the batch share is known to repeat:
    those rows get a ``spread`` of their own and need no company. One row for
    each anchor, with spread 0, stands for the batch towards all others.
    """
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), text_bytes(batch.column(1))
        anchors, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for lo, hi in text_groups(texts):
            words = hash_words(texts[lo:hi])
            least, whole = window_anchors(words.hashes), whole_runs(words.doc, LENGTH)
            least, own = least[whole], words.doc[: len(whole)][whole]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (own[1:] != own[:-1])
            anchors.append(least[new])
            docs.append(own[new].astype(np.int64) + lo)
        anchor, doc = np.concatenate(anchors), np.concatenate(docs)
        order = np.lexsort((doc, anchor))
        anchor, doc = anchor[order], doc[order]
        first = np.ones(len(anchor), bool)
        first[1:] = anchor[1:] != anchor[:-1]
        group = np.cumsum(first) - 1
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(anchor))
        shared = (doc[starts] != doc[ends - 1])[group] if len(anchor) else first
        spread = np.concatenate((np.zeros(len(starts), np.int32), np.arange(1, shared.sum() + 1, dtype=np.int32)))
        kept = np.concatenate((starts, np.flatnonzero(shared)))
        yield _rows(["anchor", "spread", "doc_id"], anchor[kept].view(np.int64), spread, ids[doc[kept]])


def _matched_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around shared anchors, combined within a batch.

    Windows that a smaller document of the batch also holds are repeats for
    certain and leave as runs with a spread of their own. The others have to
    be compared with other batches under their hash.
    """
    names = ["window", "spread", "doc_id", "first", "windows"]
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), text_bytes(batch.column(1))
        shared = batch.column(2)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for lo, hi in text_groups([t if s.is_valid else None for t, s in zip(texts, shared)]):
            use = [i for i in range(lo, hi) if shared[i].is_valid]
            words = hash_words([texts[i] for i in use])
            anchors, windows = window_anchors(words.hashes), sequence_hashes(words.hashes, LENGTH)
            bounds = np.searchsorted(words.doc, np.arange(len(use) + 1))
            for k, i in enumerate(use):
                start, end = bounds[k], bounds[k + 1] - LENGTH + 1
                known = shared[i].values.to_numpy().view(np.uint64)
                at = np.flatnonzero(np.isin(anchors[start:end], known)) if end > start else []
                if len(at):
                    found.append((windows[start:end][at], np.full(len(at), ids[i]), at))
        window, doc, at = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((at, doc, window))
        window, doc, at = window[order], doc[order], at[order]
        first = np.ones(len(window), bool)
        first[1:] = window[1:] != window[:-1]
        least = doc[first][np.cumsum(first) - 1] if len(window) else doc
        open_, closed = doc == least, doc > least
        doc_r, at_r = doc[closed], at[closed]
        order = np.lexsort((at_r, doc_r))
        doc_r, at_r = doc_r[order], at_r[order]
        new = np.ones(len(doc_r), bool)
        new[1:] = (doc_r[1:] != doc_r[:-1]) | (at_r[1:] != at_r[:-1] + 1)
        runs = np.flatnonzero(new)
        lengths = np.diff(np.append(runs, len(doc_r)))
        n = int(open_.sum())
        yield _rows(
            names,
            np.concatenate((window[open_].view(np.int64), np.zeros(len(runs), np.int64))),
            np.concatenate((np.zeros(n, np.int32), np.arange(1, len(runs) + 1, dtype=np.int32))),
            np.concatenate((doc[open_], doc_r[runs])),
            np.concatenate((at[open_], at_r[runs])).astype(np.int32),
            np.concatenate((np.ones(n, np.int32), lengths.astype(np.int32))),
        )


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, repeats in zip(batch.column(1), batch.column(2)):
            words = (text.cast(pa.binary()).as_py() or b"").split()
            n_words.append(len(words))
            if repeats.is_valid:
                runs = repeats.values
                first, count = runs.field("first").to_numpy(), runs.field("windows").to_numpy()
                turns = np.zeros(len(words) + 1, np.int64)
                np.add.at(turns, first, 1)
                np.add.at(turns, first + count - 1 + LENGTH, -1)
                stays = np.cumsum(turns[:-1]) == 0
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that a smaller doc_id also holds.

    A passage is ``LENGTH`` consecutive words or more; documents are judged as
    they came, not by what is left of them. The result has doc_id, the number
    of words and of removed words, and the kept words joined by one space.
    Null, empty and shorter texts lose nothing. Rows that share a doc_id, or
    have none and come last, are documents of their own in the order of their
    texts. Other columns are not read. Batches combine their own matches
    first, so a passage that very many documents share brings at most a few
    rows of each batch together.
    """
    return with_distinct_ids(docs.select("doc_id", "text"), _remove_repeats)


def _remove_repeats(texts: DataFrame) -> DataFrame:
    anchors = texts.mapInArrow(_doc_anchors, "anchor long, spread int, doc_id long")
    company = F.count(F.lit(1)).over(Window.partitionBy("anchor", "spread"))
    shared = (
        anchors.withColumn("company", company).where("spread > 0 or company > 1")
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    )
    windows = texts.join(shared, "doc_id", "left").mapInArrow(
        _matched_windows, "window long, spread int, doc_id long, first int, windows int"
    )
    least = F.min("doc_id").over(Window.partitionBy("window", "spread"))
    repeats = (
        windows.withColumn("least", least).where("spread > 0 or least < doc_id")
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("repeats"))
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """Word counts of each document and the digest of its text without repeats."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
