"""Extract the main content of web pages by learning each host's template from its pages."""
