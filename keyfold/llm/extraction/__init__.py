"""Web page text extraction: ``blocks`` segments a page, ``main_text`` selects its main content."""
