"""PII detection in text using fixed regex patterns, plus a weakly supervised classifier for additional spans."""
