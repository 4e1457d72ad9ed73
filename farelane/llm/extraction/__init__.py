"""Extract the main text content from web pages."""
