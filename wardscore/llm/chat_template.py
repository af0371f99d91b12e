"""The chat template and a visitor that renders typed content parts with it.

A turn is ``<|turn|>role<|content|>content<|end|>``. Text is written verbatim, except that control strings are escaped.
Images, audio and documents are written as numbered placeholders such as ``<|image_1|>``, which the trainer
expands into the attachment's tokens.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"

# Control strings are escaped by replacing their first character with an entity. This covers the template's markers,
# the common ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``, and the entities themselves.
_ENTITIES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _ENTITIES.items()}
_CONTROL_PATTERN = re.compile(r"<(?=\||/?s>)|\[(?=/?INST])|&(?=lt;|lsqb;|amp;)")
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(CONTENT)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(lambda match: _ENTITIES[match[0]], text)


def unescape(text: str) -> str:
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into ``(role, content)`` pairs. Placeholders are left in the content."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted_text)
    ]


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings for counting attachment tokens. The defaults replace missing or non-positive sizes."""

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    default_pixels: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1


class TranscriptBuilder:
    """A content part visitor that builds the formatted text and its training metadata.

    ``loss_spans`` are the half-open code point ranges to compute loss on: the text of the trained roles, excluding
    markers and placeholders. ``n_special_tokens`` counts markers and attachment tokens, and ``texts`` holds the
    remaining text to tokenize. Placeholder numbers start at ``attachment_offset + 1``, so they can continue from
    earlier segments of the conversation.
    """

    def __init__(
        self,
        attachment_config: AttachmentTokenConfig,
        trained_roles: frozenset[str],
        attachment_offset: int = 0,
    ):
        self._expansion = attachment_config
        self._trained_roles = trained_roles
        self._earlier = attachment_offset
        self._pieces: list[str] = []
        self._trained = False
        self.n_chars = self.n_turns = self.n_special_tokens = 0
        self.texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    def text(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Mapping | None]) -> None:
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._trained = role in self._trained_roles
        self._write(TURN, 1)
        self._write(escape(role))
        self._write(CONTENT, 1)
        for part_type, group in groupby(
            filter(None, parts), lambda part: part.get("type") or "text"
        ):
            if part_type == "text":
                # Join adjacent text parts before escaping, so a control string cannot be injected across parts.
                self.visit_text("".join(part.get("text") or "" for part in group))
            else:
                for part in group:
                    visitors.get(part_type, self.visit_unknown)(part)
        self._write(END, 1)
        self.n_turns += 1

    def visit_text(self, text: str) -> None:
        escaped = escape(text)
        if escaped and self._trained:
            self.loss_spans.append((self.n_chars, self.n_chars + len(escaped)))
        self._write(escaped)

    def visit_image(self, part: Mapping) -> None:
        dimensions = (
            _get_size_or_default(part, field, self._expansion.default_pixels)
            for field in ("width", "height")
        )
        self._attach(
            "image",
            part,
            math.prod(
                math.ceil(pixels / self._expansion.patch_pixels)
                for pixels in dimensions
            ),
        )

    def visit_audio(self, part: Mapping) -> None:
        seconds = _get_size_or_default(part, "seconds", self._expansion.default_seconds)
        self._attach(
            "audio", part, math.ceil(seconds * self._expansion.audio_tokens_per_second)
        )

    def visit_document(self, part: Mapping) -> None:
        pages = _get_size_or_default(part, "pages", self._expansion.default_pages)
        self._attach(
            "document", part, math.ceil(pages) * self._expansion.tokens_per_page
        )

    def visit_unknown(self, part: Mapping) -> None:
        self._attach("unknown", part, 1)

    def _attach(self, part_type: str, part: Mapping, n_tokens: int) -> None:
        placeholder = f"<|{part_type}_{self._earlier + len(self.attachments) + 1}|>"
        reference = {
            "placeholder": placeholder,
            "type": part_type,
            "uri": part.get("uri"),
        }
        self.attachments.append(
            {**reference, "start": self.n_chars, "n_tokens": n_tokens}
        )
        self._write(placeholder, n_tokens)

    def _write(self, fragment: str, n_special_tokens: int = 0) -> None:
        self._pieces.append(fragment)
        self.n_chars += len(fragment)
        self.n_special_tokens += n_special_tokens
        if fragment and not n_special_tokens:
            self.texts.append(fragment)


def _get_size_or_default(part: Mapping, field: str, default: float) -> float:
    size = part.get(field)
    return size if size is not None and 0 < size < math.inf else default
