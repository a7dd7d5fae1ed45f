"""Synthetic filler text. Uses pseudowords so that models learn from word position rather than vocabulary."""

from random import Random

# Common English, German, French and Spanish function words.
FUNCTION_WORDS = """
    a an and are as at be by for from in is it of on that the this to was with
    das der die ein für mit nicht und von zu avec dans de des en et la le les pour un con el las los para por que
""".split()


def generate_word(random: Random) -> str:
    syllables = (
        random.choice("bdfghklmnprstvwz") + random.choice("aeiou")
        for _ in range(random.randint(2, 4))
    )
    return "".join(syllables) + random.choice(("", "n", "r", "s"))


def generate_proper_noun(random: Random) -> str:
    return generate_word(random).capitalize()


def words(random: Random, min_count: int, max_count: int) -> str:
    draws = [random.random() for _ in range(random.randint(min_count, max_count))]
    return " ".join(
        random.choice(FUNCTION_WORDS) if draw < 0.4 else generate_word(random)
        for draw in draws
    )


def generate_sentences(random: Random, min_count: int, max_count: int) -> str:
    return " ".join(
        f"{words(random, 1, 18).capitalize()}."
        for _ in range(random.randint(min_count, max_count))
    )
