"""Per-shop price extraction settings. Jobs take these as arguments; the constants are defaults."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Shop:
    """Price extraction settings for a shop, identified by ``domain`` in the page URL.

    ``whole`` and ``cents`` are the CSS classes of the price's integer and fractional elements.
    ``default_cents`` is the fallback for missing cents; if unset, both elements are required.
    """

    name: str
    domain: str
    whole: tuple[str, ...]
    cents: tuple[str, ...]
    default_cents: str | None = None
    separator: str = "."
    trim: bool = True


FEIRAZUL = Shop(
    name="Feirazul",
    domain="feirazul.example",
    whole=("andes-money-amount__fraction",),
    cents=("andes-money-amount__cents", "andes-money-amount__cents--superscript-36"),
    default_cents="00",
)
LOJAVENTO = Shop(
    name="Lojavento",
    domain="lojavento.example",
    whole=("a-price-whole",),
    cents=("a-price-fraction",),
)

SHOPS = (FEIRAZUL, LOJAVENTO)
SHOP_NAMES = (FEIRAZUL.name, LOJAVENTO.name)

# The crawler scrapes only Feirazul and stores the text untrimmed. The browser scrapes both shops,
# requires cents and formats Feirazul prices with a decimal comma.
CRAWLER_SHOPS = (replace(FEIRAZUL, trim=False),)
BROWSER_SHOPS = (replace(FEIRAZUL, separator=",", default_cents=None), LOJAVENTO)

# CSS classes shared by product pages.
TITLE_CSS_CLASSES = ("titulo",)
SELLER_CSS_CLASSES = ("vendedor", "nome")
STOCK_CSS_CLASSES = ("estoque",)
SOLD_OUT_TEXT = "Esgotado"


@dataclass(frozen=True)
class HtmlBlock:
    """An HTML fragment from the first element of class ``token`` to the next ``closing_tag``."""

    token: str
    closing_tag: str


MAIN_PRICE_BLOCK = HtmlBlock("preco", "</div>")
FORMER_PRICE_BLOCK = HtmlBlock("antes", "</s>")
