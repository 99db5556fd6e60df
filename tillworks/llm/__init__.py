"""Operators that prepare a text corpus for training language models.

They take documents with the columns `doc_id` and `text`; any other columns are ignored or passed through.
"""

from tillworks.session import register_pickle_by_value

register_pickle_by_value(__name__)
