"""Text, vector and web-page operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to whole tables.
Nothing else in the library imports this subpackage.
"""
