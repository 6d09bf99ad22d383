"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes."""

from reelmill.llm.html.extraction import extract_main_text, fit_extractor

__all__ = ["extract_main_text", "fit_extractor"]
