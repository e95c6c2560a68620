"""Rule-based extraction of disclosure flags from accounts text, as a free, deterministic alternative to a model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmwatch.functions.text import (
    ASCII_WHITESPACE,
    split_words,
    has_phrase,
    has_phrase_sequence,
    words_may_have_phrase,
    text_may_have_phrase,
    split_sentences,
    strip_chars,
)
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS

Phrases = Sequence[str]


@dataclass(frozen=True)
class Cue:
    """A rule matching sentences that contain one of ``subjects``, one of ``signs`` and none of ``unless``."""

    subjects: Phrases
    signs: Phrases
    unless: Phrases = ()

    def possible_in(self, lowercase_text: str) -> str:
        return f"({text_may_have_phrase(lowercase_text, self.signs)} AND {text_may_have_phrase(lowercase_text, self.subjects)})"

    def possible_with(self, words: str) -> str:
        return f"({words_may_have_phrase(words, self.signs)} AND {words_may_have_phrase(words, self.subjects)})"

    def met_by(self, sentence: str) -> str:
        is_excluded = has_phrase(sentence, self.unless) if self.unless else "false"
        return f"({has_phrase(sentence, self.signs)} AND {has_phrase(sentence, self.subjects)} AND NOT {is_excluded})"


_NEGATIONS = ("no", "not", "nor", "neither", "never", "none", "nothing", "nobody")

# Words that terminate a negation's scope, and words that start a clause with a different subject.
_CONJUNCTIONS = (
    "and",
    "but",
    "so",
    "because",
    "although",
    "though",
    "unless",
    "which",
    "however",
)
_SUBORDINATORS = ("that", "while", "whereas", "when", "after", "before", "because")


@dataclass(frozen=True)
class NegatableCue(Cue):
    """A cue that ignores negated matches, based on NegEx (Chapman et al., 2001).

    A negation's scope extends to the end of its clause: "no loan was made to a director" negates the loan, while "a loan
    to a director bears no interest" does not. With ``one_clause``, no subordinate clause may begin between the subject
    and sign phrases, which ensures that the sign refers to that subject.
    """

    one_clause: bool = False

    def met_by(self, sentence: str) -> str:
        is_negated = has_phrase_sequence(
            sentence,
            _NEGATIONS,
            [*self.signs, *self.subjects],
            _CONJUNCTIONS,
            marks=",;:",
        )
        conditions = [super().met_by(sentence), f"NOT {is_negated}"]
        if self.one_clause:
            phrase_orders = (self.subjects, self.signs), (self.signs, self.subjects)
            conditions.append(
                f"({' OR '.join(has_phrase_sequence(sentence, *order, _SUBORDINATORS) for order in phrase_orders)})"
            )
        return f"({' AND '.join(conditions)})"


Rubric = Mapping[str, Sequence[Cue]]

_CONNECTED_PARTIES = ("director", "directors", "close family", "key management")
_TRANSACTION_TERMS = ("loan", "lent", "leased", "sold", "purchased")
_TRANSACTION_EXCLUSIONS = ("no", "group", "exemption")
_GOING_CONCERN_INDICATORS = ("material uncertainty", "other than", "emphasis of matter")

# The standard wording of each disclosure, with its usual negations.
STANDARD_RUBRIC: Rubric = {
    "going_concern": [
        Cue(
            ["going concern"],
            _GOING_CONCERN_INDICATORS,
            unless=["no material uncertainty"],
        )
    ],
    "auditor_resignation": [Cue(["auditor", "auditors"], ["resigned", "removed"])],
    "related_party": [
        Cue(_CONNECTED_PARTIES, _TRANSACTION_TERMS, unless=_TRANSACTION_EXCLUSIONS)
    ],
}

# Plain-language terms for business continuity, uncertainty, closure and resolved risks.
_CONTINUITY_TERMS = (
    "going concern",
    "keep going",
    "carry on",
    "go on",
    "continue",
    "continued",
    "continuing",
    "in business",
    "trading",
    "survive",
    "survival",
    "viable",
    "viability",
    "solvent",
    "afloat",
    "stay open",
    "existence",
    "future",
    "its debts",
    "its bills",
    "its liabilities",
    "its obligations",
    "its creditors",
    "its way",
    "fall due",
)
_UNCERTAINTY_TERMS = (
    "uncertainty",
    "uncertainties",
    "uncertain",
    "doubt",
    "doubts",
    "doubtful",
    "unable",
    "unsure",
    "unclear",
    "unlikely",
    "question",
    "threat",
    "threaten",
    "threatens",
    "threatened",
    "jeopardy",
    "at risk",
    "danger",
    "depends",
    "dependent",
    "hinges",
    "only if",
)
_INABILITY_TERMS = (
    "may not",
    "might not",
    "will not",
    "would not",
    "could not",
    "cannot",
    "not certain",
    "not clear",
    "not sure",
    "not know",
    "not known",
    "no certainty",
    "no assurance",
    "no guarantee",
)
_CLOSURE_TERMS = (
    "wind",
    "winding up",
    "wound up",
    "wound down",
    "liquidate",
    "liquidated",
    "liquidation",
    "liquidator",
    "into administration",
    "administrator",
    "administrators",
    "insolvent",
    "insolvency",
    "cease",
    "stop trading",
    "close down",
    "to close",
    "closure",
    "shut",
    "fail",
    "collapse",
    "run out",
    "runs out",
    "exhausted",
)
_FORWARD_LOOKING_TERMS = (
    "intends",
    "intend",
    "decided",
    "resolved",
    "plans",
    "plan",
    "expects",
    "expect",
    "expected",
    "likely",
    "may",
    "might",
    "could",
    "will",
    "would",
    "must",
    "unless",
    "faces",
    "forecast",
    "forecasts",
)
_RESOLVED_TERMS = (
    "been resolved",
    "was resolved",
    "lifted",
    "dispelled",
    "removed",
    "passed",
    "fallen away",
    "gone",
    "overcome",
)

# Plain-language terms for an auditor's departure, and exclusions for departures from other audit-related roles.
_DEPARTURE_TERMS = (
    "resign",
    "resigned",
    "resigning",
    "resignation",
    "remove",
    "removed",
    "removal",
    "dismiss",
    "dismissed",
    "quit",
    "step down",
    "stepped down",
    "stand down",
    "stood down",
    "stepped aside",
    "withdrew",
    "withdrawn",
    "walked",
    "ceased",
    "left",
    "leave",
    "leaving",
    "vacated",
    "relinquished",
    "gave up",
    "given up",
    "gave notice",
    "given notice",
    "terminated",
    "ended",
    "replaced",
    "voted out",
    "ousted",
    "sacked",
    "parted",
    "departure",
)
_AUDITOR_EXCLUSIONS = (
    "audit partner",
    "audit manager",
    "audit team",
    "audit committee",
    "internal audit",
    "rotation",
)

# Plain-language terms for related parties, transactions with them, and cases the definition excludes:
# intra-group balances, claimed exemptions, third parties and ordinary remuneration.
_INSIDER_TERMS = (
    *_CONNECTED_PARTIES,
    "board member",
    "board members",
    "member of the board",
    "chair",
    "chairman",
    "chairwoman",
    "chief executive",
    "senior manager",
    "founder",
    "owner",
    "shareholder",
    "related party",
    "family",
    "spouse",
    "wife",
    "husband",
    "son",
    "daughter",
    "brother",
    "sister",
    "father",
    "mother",
    "nephew",
    "niece",
    "cousin",
    "relative",
)
_BROAD_TRANSACTION_TERMS = (
    *_TRANSACTION_TERMS,
    "loans",
    "advance",
    "advanced",
    "advances",
    "borrowed",
    "overdrawn",
    "owed",
    "owes",
    "owing",
    "debt",
    "bought",
    "buys",
    "sells",
    "sale",
    "purchase",
    "purchases",
    "acquired",
    "transferred",
    "supplied",
    "supplies",
    "rent",
    "rented",
    "rents",
    "lease",
    "leases",
    "let",
    "lets",
    "hired",
    "fee",
    "fees",
    "paid",
    "pays",
    "payment",
    "payments",
    "received",
    "charged",
    "billed",
    "invoiced",
    "contract",
    "guaranteed",
    "waived",
    "written off",
)
_RELATED_PARTY_EXCLUSIONS = (
    "group",
    "subsidiary",
    "subsidiaries",
    "exemption",
    "exempt",
    "bank",
    "unconnected",
    "unrelated",
    "third party",
    "third parties",
    "outside",
    "salary",
    "salaries",
    "remuneration",
    "emoluments",
    "pension",
    "dividend",
    "dividends",
)

# Extends the standard wording with plain-language terms for the same events.
BROAD_RUBRIC: Rubric = {
    "going_concern": [
        NegatableCue(
            ["going concern"], _GOING_CONCERN_INDICATORS, unless=_RESOLVED_TERMS
        ),
        NegatableCue(_CONTINUITY_TERMS, _UNCERTAINTY_TERMS, unless=_RESOLVED_TERMS),
        Cue(_CONTINUITY_TERMS, _INABILITY_TERMS),
        Cue(
            ["going concern"],
            [
                "not a going",
                "no longer",
                "not appropriate",
                "not prepared",
                "not been prepared",
            ],
        ),
        NegatableCue(
            ["break up", "liquidation", "forced sale"],
            ["basis", "value", "values", "prices"],
        ),
        NegatableCue(_FORWARD_LOOKING_TERMS, _CLOSURE_TERMS),
    ],
    "auditor_resignation": [
        NegatableCue(
            ["auditor", "auditors", "audit", "auditing"],
            _DEPARTURE_TERMS,
            unless=_AUDITOR_EXCLUSIONS,
            one_clause=True,
        ),
        Cue(
            ["auditor", "auditors", "audit firm"],
            ["no longer", "declined to", "refused to", "not continue"],
        ),
    ],
    "related_party": [
        NegatableCue(
            _INSIDER_TERMS, _BROAD_TRANSACTION_TERMS, unless=_RELATED_PARTY_EXCLUSIONS
        )
    ],
}

# Order matters: a document is classified as the first kind with a matching phrase.
ACCOUNTS_KIND_PHRASES = {
    "dormant": ["dormant"],
    "micro": ["micro"],
    "abridged": ["abridged"],
    "full": ["strategic", "independent auditor"],
}


def extract_disclosures(
    texts: DataFrame,
    rubric: Rubric = STANDARD_RUBRIC,
    passthrough_columns: Sequence[str] = ("company_number",),
) -> DataFrame:
    """Extract the three flags from every non-empty ``doc_text``, each with its first matching sentence as evidence.

    Everything runs inside the JVM with no shuffle. A document is only split into sentences if it contains a cue's
    phrases, and a cue's patterns are only matched against sentences that contain its words.
    """
    prefilter = " OR ".join(
        cue.possible_in("lowered")
        for flag in DISCLOSURE_EVIDENCE_COLUMNS
        for cue in rubric[flag]
    )
    return _apply_rubric(
        texts.filter("doc_text <> ''"), rubric, passthrough_columns, prefilter
    )


def replies_to_transcripts(answers: DataFrame) -> DataFrame:
    """Replace the document transcript in each ``response`` with a model-style JSON reply, using the broad rubric."""
    passthrough_columns = [name for name in answers.columns if name != "response"]
    texts = answers.selectExpr(
        *passthrough_columns,
        "response AS doc_text",
        "response IS NOT NULL AS transcribed",
    )
    flag_structs = (
        f"struct({flag} AS present, {evidence_col} AS evidence) AS {flag}"
        for flag, evidence_col in DISCLOSURE_EVIDENCE_COLUMNS.items()
    )
    reply_expr = f"if(transcribed, to_json(struct({', '.join(flag_structs)}, accounts_kind)), NULL) AS response"
    return _apply_rubric(
        texts, BROAD_RUBRIC, [*passthrough_columns, "transcribed"]
    ).selectExpr(*passthrough_columns, reply_expr)


def _apply_rubric(
    texts: DataFrame,
    rubric: Rubric,
    passthrough_columns: Sequence[str],
    prefilter: str = "true",
) -> DataFrame:
    """Apply ``rubric`` to each document whose ``lowered`` text passes ``prefilter``.

    Prefiltering only improves performance when the rubric's terms are rare.
    """
    tokenize_lambda = f"sentence -> named_struct('text', sentence, 'words', {split_words('sentence')})"
    documents = texts.selectExpr(
        *passthrough_columns, "doc_text", "lower(doc_text) AS lowered"
    ).selectExpr(
        "*",
        f"if({prefilter}, transform({split_sentences('doc_text')}, {tokenize_lambda}), NULL) AS worded",
    )
    with_evidence = documents.selectExpr(
        *passthrough_columns,
        *(
            f"{_first_matching_sentence(rubric[flag])} AS {evidence_col}"
            for flag, evidence_col in DISCLOSURE_EVIDENCE_COLUMNS.items()
        ),
        f"{_classify_accounts_kind()} AS accounts_kind",
    )
    finding_exprs = []
    for flag, evidence_col in DISCLOSURE_EVIDENCE_COLUMNS.items():
        finding_exprs.append(f"{evidence_col} IS NOT NULL AS {flag}")
        finding_exprs.append(
            f"coalesce({strip_chars(evidence_col, ASCII_WHITESPACE)}, '') AS {evidence_col}"
        )
    return with_evidence.selectExpr(
        *passthrough_columns, *finding_exprs, "accounts_kind"
    )


def _first_matching_sentence(cues: Sequence[Cue]) -> str:
    matches_any_cue = " OR ".join(
        f"({cue.possible_with('sentence.words')} AND {cue.met_by('sentence.text')})"
        for cue in cues
    )
    return f"get(filter(worded, sentence -> {matches_any_cue}), 0).text"


def _classify_accounts_kind() -> str:
    branches = " ".join(
        f"WHEN {text_may_have_phrase('lowered', phrases)} AND {has_phrase('doc_text', phrases)} THEN '{kind}'"
        for kind, phrases in ACCOUNTS_KIND_PHRASES.items()
    )
    return f"CASE {branches} ELSE 'unknown' END"
