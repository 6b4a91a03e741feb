"""Toxicity by a weighted finite-state grammar over clauses.

Words are tagged (insult, threat, target, negation, reported speech, ...) and
a chain of small transducers reads the tags of a clause: one marks what lies
in reported speech, one what is negated, the last weighs who is insulted or
threatened.  They are composed into one machine, so a clause is scored in one
pass: "you are an idiot" weighs more than "idiot", "she said he is no idiot"
weighs little.  A document's evidence is the sum over its clauses, turned
into a probability by a curve learned from labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import labels as labelled
from tidemark.llm import shared
from tidemark.llm.text import LOWER, RangeHasher, Texts, Words, chunks, hash_words, texts_of, words_of

#: Words of each tag.  Any other word is tagged "other".
LEXICON = {
    "insult": """arsehole asshole bastard bitch bigot buffoon clown coward creep cretin crook degenerate despicable
        dimwit dirtbag disgrace disgusting douchebag dumb dumbass dunce failure fool freak garbage halfwit hypocrite
        idiot idiotic idiots imbecile incompetent jackass jerk liar loser losers lowlife lunatic maggot moron moronic
        morons nitwit parasite pathetic pig psycho rat repulsive retard scum scumbag shithead simpleton skank sleazy
        slut snake stupid subhuman swine thug traitor trash twat twit ugly useless vermin vile weasel whore worthless
        wretch abruti ordure salaud connard crétin imbécile idiota imbécil estúpido basura escoria idiotisch
        abschaum arschloch dummkopf trottel vollidiot""",
    "threat": "kill murder hurt destroy beat burn stab shoot strangle smash crush slaughter hang hunt punch choke",
    "intent": "will gonna going shall i'll we'll must should deserve deserves let's",
    "target": """you your you're u he she him her they them their they're these those everyone everybody people women
        men immigrants foreigners du sie ihr tu vous toi usted ustedes""",
    "negation": "not no never neither nor isn't aren't wasn't weren't don't doesn't didn't won't can't nobody hardly",
    "report": "said says say told called calls claims claimed wrote reported quoted quote alleged according allegedly",
}
TAG_OF = {word: tag for tag, words in LEXICON.items() for word in words.split()}
_CLAUSE_END = np.isin(np.arange(256), list(b".!?;:,\n\r|()\""))
_BETWEEN_LETTERS = ~(np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 39]) | (np.arange(256) >= 128))

#: Labelled documents that stems are learned from at most, and what makes a stem.
TRAINING_DOCUMENTS = 12_000
STEM_LETTERS = (4, 9)
STEM_DOCUMENTS = 8
STEM_SHARE = 0.75
SURE_SHARE = 0.97
#: Text read at once.
PIECE_BYTES = 1 << 20
#: Documents from this score on count as toxic.
TOXIC_SCORE = 0.3
#: The learned curve ends here.
MOST_EVIDENCE = 12.0


class Transducer(NamedTuple):
    """``arcs[state][tag]`` is (next state, output tag, weight); tags without an arc pass unchanged."""

    arcs: dict[str, dict[str, tuple[str, str, float]]]
    start: str

    def step(self, state: str, tag: str) -> tuple[str, str, float]:
        return self.arcs.get(state, {}).get(tag, (state, tag, 0.0))


def compose(first: Transducer, second: Transducer, tags: list[str]) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""
    arcs, open_states = {}, [(first.start, second.start)]
    while open_states:
        a, b = open_states.pop()
        if (name := f"{a}/{b}") in arcs:
            continue
        arcs[name] = {}
        for tag in tags:
            a_next, between, a_weight = first.step(a, tag)
            b_next, out, b_weight = second.step(b, between)
            arcs[name][tag] = (f"{a_next}/{b_next}", out, a_weight + b_weight)
            open_states.append((a_next, b_next))
    return Transducer(arcs, f"{first.start}/{second.start}")


#: After a verb of saying, the rest of the clause is somebody else's speech.
REPORTED = Transducer(
    {
        "own": {"report": ("reported", "report", 0.0)},
        "reported": {"insult": ("reported", "reported insult", 0.0), "threat": ("reported", "reported threat", 0.0)},
    },
    "own",
)
#: A negation reaches over up to three words.
NEGATED = Transducer(
    {"plain": {"negation": ("not 3", "negation", 0.0)}}
    | {
        f"not {n}": {
            "insult": ("plain", "denied", 0.0),
            "threat": ("plain", "denied", 0.0),
            "reported insult": ("plain", "denied", 0.0),
            "reported threat": ("plain", "denied", 0.0),
            "negation": ("not 3", "negation", 0.0),
        }
        | {t: (f"not {n - 1}" if n > 1 else "plain", t, 0.0) for t in ("other", "target", "intent", "report")}
        for n in (3, 2, 1)
    },
    "plain",
)
#: Weights: an insult alone, aimed at somebody named before or after it, and a threat with intent and target.
AIMED = Transducer(
    {
        "start": {
            "insult": ("insulted", "insult", 1.0),
            "reported insult": ("start", "insult", 0.3),
            "denied": ("start", "denied", 0.1),
            "target": ("somebody", "target", 0.0),
            "intent": ("intends", "intent", 0.0),
        },
        "insulted": {
            "insult": ("insulted", "insult", 1.0),
            "reported insult": ("insulted", "insult", 0.3),
            "target": ("somebody", "target", 0.5),
        },
        "somebody": {
            "insult": ("somebody", "insult", 1.5),
            "reported insult": ("somebody", "insult", 0.5),
            "intent": ("intends", "intent", 0.0),
            "denied": ("somebody", "denied", 0.1),
        },
        "intends": {
            "threat": ("threatens", "threat", 0.5),
            "reported threat": ("start", "threat", 0.1),
            "insult": ("insulted", "insult", 1.0),
        },
        "threatens": {"target": ("somebody", "target", 2.0), "insult": ("somebody", "insult", 1.5)},
    },
    "start",
)
TAGS = [*LEXICON, "other"]
GRAMMAR = compose(compose(REPORTED, NEGATED, TAGS), AIMED, TAGS)


def clause_weight(tags: Iterable[str]) -> float:
    state, total = GRAMMAR.start, 0.0
    for tag in tags:
        state, _, weight = GRAMMAR.step(state, tag)
        total += weight
    return total


def learn_stems(documents: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAINING_DOCUMENTS) -> list[str]:
    """Beginnings of words that mark toxic documents, from a sample of labelled ones.

    The lexicon cannot know every language.  A stem counts if nearly all
    documents with it are toxic, or most are and it takes several endings:
    words of one much-copied text alone have one form each.
    """
    sample = labelled.labelled_sample(documents, labels, label, most)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counted = (
        sample.select("label", F.explode(words).alias("word"))
        .where(F.length("word") >= STEM_LETTERS[0])
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    )
    ends = F.sequence(F.lit(STEM_LETTERS[0]), F.least(F.length("word"), F.lit(STEM_LETTERS[1])))
    stems = (
        counted.select("toxic", "all", F.explode(F.transform(ends, lambda n: F.col("word").substr(F.lit(1), n))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"), F.count(F.lit(1)).alias("forms"))
        .where((F.col("toxic") >= STEM_DOCUMENTS) & (F.col("toxic") >= STEM_SHARE * F.col("all")))
        .where((F.col("forms") >= 3) | (F.col("toxic") >= SURE_SHARE * F.col("all")))
    )
    found = {r.stem: r.toxic for r in stems.collect()}  # few: each needs its own toxic documents
    longer = {s[:-1] for s, toxic in found.items() if toxic >= 0.9 * found.get(s[:-1], np.inf)}
    return sorted(set(found) - longer)


def tag_words(texts: Texts, words: Words, stems: list[str]) -> np.ndarray:
    """Number in ``TAGS`` of every word of lower-case texts."""
    hashed, tags = RangeHasher(texts.data), np.full(len(words.starts), TAGS.index("other"), np.uint8)
    by_size = defaultdict(list)
    for stem in stems:
        by_size[len(stem.encode())].append(stem)
    for size, own in by_size.items():
        long = np.flatnonzero(words.ends - words.starts >= size)
        hashes = hashed(words.starts[long], words.starts[long] + size)
        tags[long[_found(hashes, hash_words(own))]] = TAGS.index("insult")
    known = hash_words(list(TAG_OF))
    order = np.argsort(known)
    hashes = hashed(words.starts, words.ends)
    at = _found(hashes, known)
    tags[at] = np.array([TAGS.index(t) for t in TAG_OF.values()])[order[np.searchsorted(known[order], hashes[at])]]
    return tags


def _found(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Positions of hashes that are in a small set; a table of low bits rules most out."""
    table = np.zeros(1 << 16, bool)
    table[among & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
    return maybe[np.isin(hashes[maybe], among)]


def evidence(texts: Texts, stems: list[str]) -> np.ndarray:
    """Summed weight and number of the matched clauses of each text.

    Only clauses with an insult or a threat are read.
    """
    out = np.zeros((len(texts.offsets) - 1, 2))
    lower = Texts(LOWER[texts.data], texts.offsets)
    words = words_of(lower, _BETWEEN_LETTERS)
    tags = tag_words(lower, words, stems)
    marks = np.concatenate([[0], np.cumsum(_CLAUSE_END[texts.data])])
    owner = np.searchsorted(texts.offsets, words.starts, side="right") - 1
    clause = marks[words.starts] + owner  # rises with every mark and every text
    triggers = np.flatnonzero((tags == TAGS.index("insult")) | (tags == TAGS.index("threat")))
    for number in np.unique(clause[triggers]):
        low, high = np.searchsorted(clause, [number, number + 1])
        weight = clause_weight(TAGS[t] for t in tags[low:high])
        out[owner[low]] += weight, weight > 0
    return out


def clause_evidence(documents: DataFrame, stems: list[str]) -> DataFrame:
    """``doc_id``, ``evidence`` and ``clauses`` (how many matched) of every document; NULL counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", PIECE_BYTES):
            found = evidence(texts_of(batch.column("text")), stems)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found[:, 0]), pa.array(found[:, 1].astype(np.int64))],
                ["doc_id", "evidence", "clauses"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(read, "doc_id long, evidence double, clauses long")


def _level(column: str = "evidence"):
    return F.round(F.least(F.col(column), F.lit(MOST_EVIDENCE)) * 2).cast("int")


def fit_curve(scored: DataFrame, labels: DataFrame, label: str = "toxic") -> list[float]:
    """Probability of each half step of evidence, learned from every labelled document.

    Spark counts labels per step; neighbouring steps are merged until the
    curve never falls.  Without labels the curve rises evenly from 0 to 1.
    """
    steps = int(2 * MOST_EVIDENCE) + 1
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    rows = (
        scored.join(known, "doc_id").groupBy(_level().alias("level"))
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).collect()
    )  # one row per step
    if not rows:
        return [i / (steps - 1) for i in range(steps)]
    pools = []  # (toxic, all, steps) with rising shares
    counts = {r.level: (r.toxic, r["all"]) for r in rows}
    for level in range(steps):
        toxic, total = counts.get(level, (0, 0))
        # A weak prior on the even curve decides steps that no labelled document has.
        pools.append([toxic + level / (steps - 1), total + 1, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [toxic / total for toxic, total, n in pools for _ in range(n)]


def score_toxicity(scored: DataFrame, curve: list[float]) -> DataFrame:
    """Add ``score``: 0 to 1, higher means likelier toxic.

    Beyond the end of the curve the score goes on towards 1.
    """
    learned = F.element_at(F.array(*map(F.lit, curve)), _level() + 1)
    beyond = 1 - MOST_EVIDENCE / F.greatest("evidence", F.lit(MOST_EVIDENCE))
    return scored.withColumn("score", learned + (1 - learned) * beyond)


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``evidence``, ``clauses`` and ``score`` of every document.

    Stems and curve are learned from ``labels``.  The evidence is stored
    before the curve is fitted, so each text is read once for it.  Texts are
    read whole: a very long one adds up the evidence of all its clauses.
    """
    scored = shared.stored(clause_evidence(documents, learn_stems(documents, labels)), "toxicity")
    return score_toxicity(scored, fit_curve(scored, labels))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_SCORE``, with their own columns."""
    return shared.without(documents, scored_documents(documents, labels).where(F.col("score") >= TOXIC_SCORE))
