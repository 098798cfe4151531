"""Common stop words, whose ratio in a text distinguishes prose from lists, menus and noise."""

_BY_LANGUAGE = {
    "en": """a an and are as at be but by for from had has have he his i in is it its not of on or
        she that the their they this to was we were which will with you""",
    "de": """als am auch auf aus das dass dem den der des die ein eine einen er es für hat im in ist
        mit nach nicht sich sie sind und von war wird zu""",
    "fr": """à au aux avec ce dans de des du elle en est et il je la le les mais ne nous par pas
        plus pour que qui se son sont sur un une""",
    "es": """a al como con de del el en es la las lo los más no o para pero por que se son su sus un
        una y""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
