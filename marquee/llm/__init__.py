"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame:

* ``secrets``: credentials in text, with weak parts reported only when linked.
* ``toxicity``: scores after undoing obfuscated spelling.
* ``token_counts``: tokens per text without building the tokens.
* ``html_text``: the visible text of web pages, laid out in plain characters.
* ``mixing``: repeats documents so that sources reach target weights.
* ``language_id``: language of a text from n-gram filters.
* ``licenses``: licence notices, inherited down a directory tree.
* ``simhash``: groups of near-duplicate documents.
* ``fingerprints``: signatures that stay alike when part of a text changes.
* ``decontamination``: passages of test questions inside documents.
* ``source_audit``: how far the sources of a language differ in their words.
* ``minhash``: groups of documents whose word runs largely agree.
* ``conversation_trie``: shared openings of conversations and what they save.

``queries`` applies them to the tables of a data folder. Operators take the
id and text columns by name, ignore every other column, treat a null text as
an empty one and return one row per input row unless they say otherwise.
"""
