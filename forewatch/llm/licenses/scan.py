"""Matching templates within each row, by built-in functions and without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.licenses.index import (
    POSTINGS_TYPE,
    TEMPLATES_TYPE,
    LicenseIndex,
    tokenise_license_text,
)
from forewatch.llm.support.expressions import array_sum, bind, constant


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: the id, `n_words` and the `findings`, in the order of their places.

    Every anchor word in the text votes for where each of its templates would start. At every start
    on which two votes agree, the key phrases must stand and the template's words are weighed. That
    finds just what trying every template at every place would. A finding has the `first_word` (from
    0), the `label`, whether its template is `exact`, and as `score` the share of the template's
    weight that was found. Every place of an exact template is a finding of its own. Of matches that
    place one notice slightly apart, the heaviest counts, then the best aligned, then the first.

    A null or empty text has no words and no findings. Rows are scanned each by itself, even if
    their ids are null or repeat, and texts of any length are read whole. Other columns are ignored
    whatever their names, and an empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), tokenise_license_text(text_column).alias("words")
    )
    words = F.col("words")
    templates = constant(index.templates, TEMPLATES_TYPE)

    def findings(known: Column) -> Column:
        agreed = bind(
            _collect_anchor_votes(words, index),
            lambda votes: _find_candidate_starts(votes, known),
        )
        checked = F.transform(
            agreed, lambda place: _verify_match(words, place, known[place.template])
        )
        return bind(
            F.array_compact(checked), lambda found: _deduplicate_matches(found, known)
        )

    has_lead = F.arrays_overlap(words, constant(index.leads, "array<string>"))
    return texts.select(
        F.col("id").alias(id_column),
        F.size(words).cast("long").alias("n_words"),
        F.when(has_lead, bind(templates, findings))
        .otherwise(F.array())
        .alias("findings"),
    )


def _collect_anchor_votes(words: Column, index: LicenseIndex) -> Column:
    """The `template` and `start` that each posting of each anchor implies, in ascending order."""
    postings = constant(index.postings, POSTINGS_TYPE)

    def implied(word: Column, place: Column) -> Column:
        def vote(posting: Column) -> Column:
            start = place - posting.offset
            return F.struct(posting.template.alias("template"), start.alias("start"))

        return F.when(
            word.isin(list(index.postings)), F.transform(postings[word], vote)
        )

    return F.sort_array(F.flatten(F.array_compact(F.transform(words, implied))))


def _find_candidate_starts(votes: Column, templates: Column) -> Column:
    """Each `template` and `start` within the slack of two votes, once and in ascending order."""

    def with_previous(vote: Column, n: Column) -> Column:
        slack = templates[vote.template].slack

        def reach(back: int) -> Column:
            earlier = F.get(votes, n - back)
            return F.when(earlier.template == vote.template, earlier.start + slack)

        # What the vote before the previous one reaches has been listed already.
        first = F.greatest(vote.start - slack, reach(2) + 1)
        last = reach(1)
        starts = F.when(first <= last, F.sequence(first, last))
        return F.transform(starts, lambda start: vote.withField("start", start))

    return F.flatten(F.array_compact(F.transform(votes, with_previous)))


def _verify_match(words: Column, place: Column, template: Column) -> Column:
    """The place with its `merit` if the template matches there, else null."""

    def around(offset: Column | int, length: Column | int) -> Column:
        low = F.greatest(place.start + offset - template.slack, F.lit(0))
        high = F.greatest(place.start + offset + length + template.slack, low)
        return F.slice(words, low + 1, high - low)

    def weight_of(is_found: Callable[[Column, Column], Column]) -> Column:
        def counted(term: Column, offset: Column) -> Column:
            return F.when(is_found(term.word, offset), term.weight).otherwise(0)

        return array_sum(F.transform(template.terms, counted))

    def verdict(weight: Column) -> Column:
        aligned = weight_of(
            lambda word, offset: F.get(words, place.start + offset) == word
        )
        merit = F.struct(weight.alias("weight"), aligned, -place.start)
        return F.when(weight >= template.needed, place.withField("merit", merit))

    passage = F.concat_ws(" ", F.lit(""), around(0, F.size(template.terms)), F.lit(""))
    intact = F.forall(template.key_phrases, lambda phrase: passage.contains(phrase))
    nearby = weight_of(lambda word, offset: F.array_contains(around(offset, 1), word))
    return F.when(intact, bind(nearby, verdict))


def _deduplicate_matches(matches: Column, templates: Column) -> Column:
    """The matches as findings, with one for those that place the same notice slightly apart."""

    def is_best(match: Column, n: Column) -> Column:
        reach = 2 * templates[match.template].slack

        def beats(rival: Column) -> Column:
            near = (rival.template == match.template) & (
                F.abs(rival.start - match.start) <= reach
            )
            return near & (rival.merit > match.merit)

        rivals = F.slice(matches, F.greatest(n - reach, F.lit(0)) + 1, 2 * reach + 1)
        return ~F.exists(rivals, beats)

    def finding(match: Column) -> Column:
        template = templates[match.template]
        return F.struct(
            F.greatest(match.start, F.lit(0)).cast("long").alias("first_word"),
            template.label.alias("label"),
            template.exact.alias("exact"),
            (match.merit.weight / template.total).alias("score"),
        )

    return F.sort_array(F.transform(F.filter(matches, is_best), finding))
