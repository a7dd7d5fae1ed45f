"""Synthetic texts with labelled PII spans and hard negatives. All people and numbers are fictitious."""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudloom.llm.pii import (
    COMMON_WORDS,
    GIVEN_NAMES,
    LEADING_STREET_TYPES,
    MONTHS,
    STREET_SUFFIXES,
    STREET_TYPES,
    TITLES,
)
from fraudloom.llm.pii_patterns import find_pattern_matches
from fraudloom.llm.spans import SPANS_TYPE, Span
from fraudloom.llm.starters.prose import (
    generate_word,
    generate_proper_noun,
    generate_sentences,
    words,
)

# Template syntax: <a|b> is a random choice, {field} a placeholder, # a random digit and @ a random uppercase letter.
_INTRODUCTION_TEMPLATES = (
    "{opening} {title} {person} {words}.",
    "{title} {person} {words}.",
    "{opening} <my|his|her|their> name is {person}<.|, {words}.| {words}.>",
    "<My name is|Ich heiße|Je m'appelle|Me llamo|Signed by|Written by|Please contact|Contact> {person}<.| {words}.>",
    "<Dear|Hello|Hi> {person}, {words}.",
    "<Name|Full name|Patient|Customer|Author|Contact|Attn>: {person}<.|\n| {words}.>",
    "<Sincerely|Regards|Best regards|Kind regards>, {person}\n",
    "{opening} {known_person}<.|, {words}.| {words}.>",
    "{known_person}<,|> {words}.",
)
_MENTION_TEMPLATES = (
    "{again} {words}.",
    "{opening} {again} {words}.",
    "{opening} {again}<.|, {words}.|'s {words}.>",
)
_DETAIL_TEMPLATES = (
    "{opening} <lives at|resides at|address:|address is|ship to|at|{words}> {address}<.| {words}.>",
    "{opening} <call|call me at|phone|phone:|tel|tel.|mobile|fax|phone number is|reach me at> {phone}<.| {words}.>",
    "{opening} <wohnt in der|Anschrift:|an|{words}|{words},> {german_address}<.| {words}.>",
    "{opening} <habite au|adresse :|vive en la|dirección:|{words}|{words},> {romance_address}<.| {words}.>",
    "{opening} <Telefon|Tel.|téléphone|appelez le|teléfono|teléfono es|llame al> {european_phone}<.| {words}.>",
    "{opening} <geboren am|Geburtsdatum:|né le|née le|nacido el|nacida el|fecha de nacimiento:> {birth} {words}.",
    "{opening} {plain_phone} {words}.",
    "{opening} {full_phone} <{words}|{words}|{opening}>.< {opening} {same_number} {words}.|>",
    "{opening} {card} <{words}|{words}|{opening}>.< {opening} {same_number} {words}.|>",
    "{opening} <SSN|SSN:|ssn|social security number|passport|passport number|account number|IBAN|ID:|tax id|"
    "license number|passport number is|account number is> {identifier} {words}.< {opening} {same_number}.|>",
    "{opening} {social_number} {words}.",
    "{opening} <born|born on|was born on|date of birth|date of birth:|DOB|DOB:|birthday is|geboren> {birth} {words}.",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{opening} {proper}< {proper}||> {words}.",
    "{opening} {capitalised}<.| {words}.| {capitalised} {words}.>",
    "{capitalised} {capitalised} {words}.",
    "<@|{capitalised}>. <@|{capitalised}><.|,|> <{capitalised}.|{opening}.|{words}.>",
    "<{opening} |>{given}<.| {words}.|, {words}.>",
    "<{topic} {words}. {opening} {topic}.|{topic}. {topic} {words}.>",
    '{opening} <token = "{digest}"|{words} {digest}|{words}: {digest}> {words}.',
    "{opening} <on|since|until|published|updated|dated> {date}<.| {words}.>",
    "{opening} <order|invoice|page|item|version|Version|ISBN|code|total|in|of|{words}> {number}<.| {words}.>",
    "{opening} the {proper} <General Public License|License|University|Company|Foundation|Group>, {words}.",
    "<Copyright|Copyright (c)|©> {year} {proper}< Inc| Ltd| {proper}|>. All rights reserved.",
    "{opening} {acronym} {acronym} {number}.",
    "<Dear|Hello|Hi> <Sir|Madam|Customer|Team|World|All>, {words}.",
    "<Contact Us|About Us|Privacy Policy|Read More>\n",
    "{opening} <{shouting}|{noise}>",
    "{opening} <@|@,|@@@@#@@#@@@@@#@@|@@@@@@@#@@#@@@@@#@@#> {words}. <@|@.|@,> {words}.",
)
_AFTER_NAME_TEMPLATE = "<.|\n|, {words}.| {common} {words}.| {common} {words}.>"
_UNCAPITALISED_TEMPLATES = (
    "<{opening} my|{opening} his|{opening} her|my|My> name is {uncapitalised_person}"
    + _AFTER_NAME_TEMPLATE,
    "<ich heiße|mein name ist|je m'appelle|me llamo|signed by|written by|name:|patient:|customer:|author:|contact:|"
    "attn:|sincerely,|regards,> {uncapitalised_person}" + _AFTER_NAME_TEMPLATE,
    "{opening} {sure_title} {uncapitalised_person}" + _AFTER_NAME_TEMPLATE,
    "{opening} {sure_title} {uncapitalised_surname} {words}.",
    "{opening} <dear|hello|hi|contact|named|miss|ms> {lower_case_known_person}"
    + _AFTER_NAME_TEMPLATE,
    "{opening} {title} {surname} {words}. {opening} {same_in_lower_case} {words}.",
    "{opening} <dear|hello|hi|contact|named|miss|ms|the name is|file name is|its name is> {words}.",
    "{opening} <my name is|her name is|signed by|written by|name:|regards,|{sure_title}> {common} {words}.",
    "<{opening} |>{caseless}< {caseless}|>< {caseless} {caseless}|><.| {words}.>",
)
_DATE_TEMPLATE = (
    "<19##-0#-1#|1#/0#/19##|2#.0#.19##|{month} <1|>#, 19##|<2|># {month} 19##>"
)
# Maps each field to its PII label (None if it is not PII) and its template.
_FIELD_TEMPLATES = {
    "address": (
        "address",
        "<#|##|###|####> {proper} {street}<|, {proper}|, {proper}, @@ #####>",
    ),
    "phone": (
        "phone",
        "<###-###-####|(###) ###-####|###.###.####|###-####|0#### ######|0# ## ## ## ##|##########>",
    ),
    "german_address": (
        "address",
        f"{{proper}}<{'|'.join(STREET_SUFFIXES)}> <#|##|###><|, ##### {{proper}}>",
    ),
    "romance_address": (
        "address",
        "<<#|##> {leading} {proper}|{leading} {proper} <#|##>><|, ##### {proper}>",
    ),
    "european_phone": (
        "phone",
        "<0### ######|0# ## ## ## ##|### ### ###|### ## ## ##>",
    ),
    "plain_phone": ("phone", "<###-###-####|(###) ###-####>"),
    "full_phone": ("phone", "<+1 (###) ###-####|+44 ## #### ####|+49 ### #######>"),
    "identifier": (
        "identifier",
        "<###-##-####|#########|@########|@@#######|@@####################|####-####-##>",
    ),
    "social_number": ("identifier", "###-##-####"),
    "birth": ("birth_date", _DATE_TEMPLATE),
    "date": (None, _DATE_TEMPLATE),
    "title": (None, f"<{'|'.join(TITLES)}>"),
    "month": (None, f"<{'|'.join(MONTHS)}>"),
    "street": (None, f"<{'|'.join(STREET_TYPES)}>"),
    "leading": (None, f"<{'|'.join(LEADING_STREET_TYPES)}>"),
    "year": (None, "20##"),
    "acronym": (None, "<@@|@@@|@@-@@|@@@@>"),
    "number": (
        None,
        "<#|##|###|####|#####|#########|##########|#.#|#.##.#|##-##|@@##|@@#######|###############0|"
        "978-#-###-#####-#|###.###.###.###>",
    ),
}


def generate_labelled_texts(
    spark: SparkSession, count: int = 1800, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic ``text`` and its labelled PII ``spans``."""
    generators = [_TextGenerator(Random(f"{seed} {index}")) for index in range(count)]
    columns = {
        "text": [gen.text for gen in generators],
        "spans": [gen.spans for gen in generators],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"text": pa.string(), "spans": SPANS_TYPE}))
    )


class _TextGenerator:
    """Generates one labelled text, which may refer to the same person throughout."""

    def __init__(self, random: Random) -> None:
        self.text, self.spans = "", []
        self._random = random
        self._topic = generate_proper_noun(random)
        self._name = []
        templates = []
        if random.random() < 0.7:
            templates = [
                random.choice(_INTRODUCTION_TEMPLATES),
                *random.choices(
                    _MENTION_TEMPLATES, k=random.choice((0, 0, 0, 0, 1, 2, 6))
                ),
            ]
        self._choose_name(
            known=any("known_person" in template for template in templates)
        )
        if random.random() < 0.3:
            random.shuffle(templates)
        extra_templates = [
            *random.choices(_DETAIL_TEMPLATES, k=random.randint(1, 3)),
            *random.choices(_HARD_NEGATIVE_TEMPLATES, k=3),
            "{sentences}",
        ]
        topic_mentions = random.choices(
            _MENTION_TEMPLATES, k=random.choice((0, 0, 0, 2, 3, 12))
        )
        for template in [
            *extra_templates,
            *(mention.replace("again", "topic") for mention in topic_mentions),
        ]:
            templates.insert(random.randint(0, len(templates)), template)
        for template in templates:
            self._write(template + random.choice("  \n"))
        self._write(random.choice(_UNCAPITALISED_TEMPLATES))

    def _choose_name(self, known: bool) -> None:
        random = self._random
        given_name = (
            random.choice(sorted(GIVEN_NAMES))
            if known or random.random() < 0.3
            else generate_proper_noun(random)
        )
        initial = [f"{random.choice(string.ascii_uppercase)}."] * (
            random.random() < 0.2
        )
        self._name = (
            [given_name, *initial, generate_proper_noun(random)]
            if known or random.random() < 0.6
            else [given_name]
        )

    def _write(self, template: str) -> None:
        random = self._random
        while "<" in template:
            template = re.sub(
                r"<([^<>]*)>",
                lambda match: random.choice(match[1].split("|")),
                template,
            )
        for index, part in enumerate(re.split(r"\{(\w+)\}", template)):
            if index % 2 == 0:
                alphabets = {"#": string.digits, "@": string.ascii_uppercase}
                self.text += re.sub(
                    "[#@]", lambda match: random.choice(alphabets[match[0]]), part
                )
                continue
            start, (kind, field_template) = len(self.text), _FIELD_TEMPLATES.get(
                part
            ) or self._field(part)
            self._write(field_template)
            if kind:
                self.spans.append(Span(kind, start, len(self.text), by_pattern=False))

    def _field(self, field_name: str) -> tuple[str | None, str]:
        random = self._random
        match field_name:
            case "person" | "known_person":
                return "name", " ".join(self._name)
            case "again":
                return "name", random.choice(
                    (
                        self._name[0],
                        self._name[-1],
                        self._name[-1],
                        " ".join(self._name),
                    )
                )
            case "uncapitalised_person":
                surname = self._field("uncapitalised_surname")[1]
                known_name = self._field("lower_case_known_person")[1]
                unknown_name = f"{generate_word(random)} {generate_word(random)}"
                return "name", random.choice(
                    (
                        surname,
                        known_name,
                        known_name,
                        unknown_name,
                        unknown_name,
                        "{caseless} {caseless}",
                    )
                )
            case "lower_case_known_person":
                return (
                    "name",
                    f"{random.choice(sorted(GIVEN_NAMES)).lower()}< {generate_word(random)}|>",
                )
            case "uncapitalised_surname":
                return "name", (
                    generate_word(random) if random.random() < 0.7 else "{caseless}"
                )
            case "surname":
                return "name", generate_proper_noun(random)
            case "same_in_lower_case":
                return (
                    "name",
                    self.text[self.spans[-1].start : self.spans[-1].end].lower(),
                )
            case "sure_title":
                return None, random.choice(
                    [title.lower() for title in TITLES if title not in ("Miss", "Ms")]
                )
            case "common":
                return None, random.choice(sorted(COMMON_WORDS))
            case "caseless":
                base_code_point = ord(random.choice("אبक一가"))
                return None, "".join(
                    chr(base_code_point + random.randrange(18))
                    for _ in range(random.randint(2, 5))
                )
            case "same_number":
                kind, start, end, _ = self.spans[-1]
                number = self.text[start:end]
                return kind, (
                    re.sub(r"\D", "", number)[-10:] if number[0] in "+4" else number
                )
            case "card":
                prefix = f"4{random.randrange(10**14):014}"
                return "identifier", next(
                    prefix + digit
                    for digit in string.digits
                    if any(find_pattern_matches(prefix + digit))
                )
            case "opening":
                return None, words(random, 1, 6).capitalize()
            case "words":
                return None, words(random, 1, 6)
            case "sentences":
                return None, generate_sentences(random, 1, 5)
            case "capitalised":
                return None, words(random, 1, 1).capitalize()
            case "proper":
                return None, generate_proper_noun(random)
            case "given":
                return None, random.choice(sorted(GIVEN_NAMES))
            case "topic":
                return None, self._topic
            case "digest":
                return None, random.randbytes(random.choice((16, 20, 32))).hex()
            case "shouting":
                uppercase_words = random.choices(
                    generate_sentences(random, 2, 3).upper().split(), k=16
                )
                return None, random.choice((" ", "!! ")).join(uppercase_words)
            case "noise":
                punctuation = random.sample(
                    string.punctuation.translate(str.maketrans("", "", "#@<>{}")), 3
                )
                initials = [
                    f"{letter}{random.choice(('', '.', ','))}"
                    for letter in random.sample("AEIOUÉÖ", 2)
                ]
                tokens = [*generate_sentences(random, 1, 2).split(), *initials]
                return None, " ".join(
                    token + 3 * random.choice(punctuation)
                    for token in random.choices(tokens, k=12)
                )
        raise KeyError(field_name)
