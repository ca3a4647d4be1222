"""Candidate span extraction and noisy labeling functions, which vote +1 for PII, -1 for non-PII or 0 to abstain."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.llm.pii.spans import extract_digits, is_card, matches

# Common English, German, French and Spanish given names and surnames.
GIVEN_NAMES = """
    adam alejandro alexander alice amanda ana andrea andreas andrew anna anne anthony antonio barbara brian camille
    carlos carmen carol catherine charles christopher claire daniel david diego edward elena elizabeth emily emma eric
    francisco françois george hannah hans helen isabel isabelle jacques james jane javier jean jennifer jessica john
    jorge josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucía luis manuel margaret maria maría
    marie mary matthew michael michel michelle miguel monika nancy nathalie nicolas olivia patricia paul peter petra
    philippe pierre rachel richard robert sabine sandra sarah sophie stefan steven susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    adams allen anderson baker becker bernard brown campbell carter chen clark davis doe dubois durand evans fernández
    fischer garcia garcía gómez gonzález harris hernández hoffmann jackson johnson jones kim laurent lee lefebvre
    leroy lewis lópez martin martínez meyer miller mitchell moore moreau müller nelson nguyen patel pérez roberts
    robinson rodríguez sánchez schmidt schneider schulz scott singh smith taylor thompson wagner walker wang weber
    williams wilson wright
""".split()
# Capitalised words that name things and places rather than people.
COMMON_WORDS = """
    act agency association bank center centre city college commons company corporation council county court department
    east foundation general group hotel inc institute international island kingdom lake library license ltd ministry
    museum national new north office park policy public republic river road school service society software south
    states street union united university version west
""".split()
# Words that precede a name but are not part of it.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Monsieur Madame Sr Sra Señor Señora".split()
)
GREETINGS = "Dear Hi Hello Thanks Contact Call Ask Liebe Lieber Cher Chère Estimado Estimada".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Terrace Way".split()
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)
TOP_LEVEL_DOMAINS = "com org net edu gov io de fr es uk".split()


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


class EntityType(NamedTuple):
    """``pattern`` is a high-recall candidate regex; ``cue`` matches context that often precedes a true positive."""

    pattern: str
    cue: str


_CAPITALISED = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_AFTER_TITLE = rf"(?<=\b{_any_of(TITLES)}\.?\x20)"
_DOT = r"(?:\x20?[\[(]dot[\])]\x20?|\.)"

ENTITY_TYPES = {
    "masked_email": EntityType(
        rf"[\w.+-]{{1,64}}+\x20?[\[(]at[\])]\x20?[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        "e-?mail|contact|write to",
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d(?:\x20?[A-Z\d]{4}){3,7}(?:\x20?[A-Z\d]{1,3})?",
        "iban|account|konto|compte|cuenta",
    ),
    "national_id": EntityType(r"\d{3}-\d\d-\d{4}", "ssn|social security|tax id"),
    "birth_date": EntityType(
        r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}",
        "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    "local_phone": EntityType(
        r"(?:\(\d{2,5}\)\x20?|\d{2,5}[\x20./-])\d{3,4}[\x20.-]?\d{3,4}",
        "phone|tel|call|mobile|fax|telefon|teléfono",
    ),
    "account": EntityType(
        r"\d{6,30}", "account|passport|licen[sc]e|card|patient|konto|compte|cuenta"
    ),
    "address": EntityType(
        rf"\d{{1,5}}(?:\x20{_CAPITALISED}){{1,3}}?\x20{_any_of(STREET_TYPES)}",
        "address|lives|living|resides|ship to",
    ),
    "secret": EntityType(
        r"(?<!-)(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        "token|secret|key|password|passwd|bearer",
    ),
    "name": EntityType(
        rf"(?=\p{{Lu}})(?!{_any_of(TITLES + GREETINGS)}\b)"
        rf"(?:{_CAPITALISED}(?:\x20\p{{Lu}}\.)?(?:\x20{_CAPITALISED}){{1,2}}|{_AFTER_TITLE}{_CAPITALISED})",
        "|".join([*TITLES, "dear", "name", "signed", "regards", "sincerely"]),
    ),
}
NEGATIVE_CUE = "version|order|invoice|isbn|issn|doi|sku|serial|commit|checksum|hash|md5|sha-?\\d+|uuid|ticket|published"

_CANDIDATE = rf"(?<![\p{{L}}\d_])(?=\S){_any_of(entity.pattern for entity in ENTITY_TYPES.values())}(?![\p{{L}}\d_])"
# Filler words allowed between a cue and its span.
_FILLER = r"(?:[^\p{L}\d]++(?:is|was|at|on|me|us|of|no|nr|number|id|am|le|el)){0,3}[^\p{L}\d]*+\z"


def candidates(text: Column) -> Column:
    """Find ``matches`` for all entity types in one pass, setting ``kind`` to the first type whose pattern matches."""

    def infer_entity_type(value: Column) -> Column:
        *names, fallback = ENTITY_TYPES
        return F.coalesce(
            *(
                F.when(value.rlike(f"^(?:{ENTITY_TYPES[name].pattern})$"), name)
                for name in names
            ),
            F.lit(fallback),
        )

    return F.transform(
        matches(text, _CANDIDATE),
        lambda match: match.withField("kind", infer_entity_type(match.value)),
    )


def _by_entity_type(candidate: Column, **conditions: Column) -> Column:
    return F.coalesce(
        *(
            F.when(candidate.kind == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _vote(condition: Column, vote: int) -> Column:
    return F.when(condition, vote).otherwise(0)


def _follows_cue(candidate: Column, cue: str) -> Column:
    return candidate.before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cue}){_FILLER}")


def _name_contains(candidate: Column, words: list[str], template: str) -> Column:
    return _by_entity_type(
        candidate, name=candidate.value.rlike("(?iu)" + template.format(_any_of(words)))
    )


def _is_valid_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _label_strict_format(candidate: Column) -> Column:
    value = candidate.value
    is_valid = _by_entity_type(
        candidate,
        iban=_is_valid_iban(value),
        national_id=value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        account=F.when(F.length(value) >= 13, is_card(value)),
        local_phone=F.when(
            value.rlike(r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-\d{4}$"), True
        ),
    )
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def _label_placeholder(candidate: Column) -> Column:
    has_dummy_digits = extract_digits(candidate.value).rlike(
        r"^(?:(\d)\1{5,}+|0?123456\d*+)$"
    )
    return _vote(
        has_dummy_digits
        | candidate.value.rlike(r"(?i)x{6}|your_|^(\p{L}++) \1(?: |$)| (\p{L}++) \2$"),
        -1,
    )


def _label_given_name(candidate: Column) -> Column:
    return _vote(_name_contains(candidate, GIVEN_NAMES, "(?:^| ){}[ -]"), 1)


def _label_surname(candidate: Column) -> Column:
    return _vote(_name_contains(candidate, SURNAMES, "(?:^|[ -]){}$"), 1)


def _label_common_word(candidate: Column) -> Column:
    return _vote(_name_contains(candidate, COMMON_WORDS, "(?:^| ){}(?: |$)"), -1)


def _label_known_term(candidate: Column) -> Column:
    value = candidate.value
    has_known_term = _by_entity_type(
        candidate,
        masked_email=value.rlike(rf"\b{_any_of(TOP_LEVEL_DOMAINS)}$"),
        iban=value.rlike(f"^{_any_of(IBAN_COUNTRIES)}"),
        address=value.rlike(f" {_any_of(STREET_TYPES)}$"),
        secret=value.rlike(f"^{_any_of(KEY_PREFIXES)}"),
    )
    return _vote(has_known_term, 1)


def _label_cue(candidate: Column) -> Column:
    return _vote(
        _by_entity_type(
            candidate,
            **{
                name: _follows_cue(candidate, entity.cue)
                for name, entity in ENTITY_TYPES.items()
            },
        ),
        1,
    )


def _label_negative_cue(candidate: Column) -> Column:
    return _vote(_follows_cue(candidate, NEGATIVE_CUE), -1)


def _label_assignment(candidate: Column) -> Column:
    return _vote(
        _by_entity_type(
            candidate, secret=candidate.before.rlike(r"""[=:]\s*+["']\z""")
        ),
        1,
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_strict_format": _label_strict_format,
    "regex_placeholder": _label_placeholder,
    "gazetteer_given_name": _label_given_name,
    "gazetteer_surname": _label_surname,
    "gazetteer_common_word": _label_common_word,
    "gazetteer_known_term": _label_known_term,
    "context_cue": _label_cue,
    "context_counter_cue": _label_negative_cue,
    "context_assigned": _label_assignment,
}
