"""Main-text extraction from web pages, with one inferred wrapper per host."""
