"""CLI entry point: `python -m millrace.llm COMMAND --option value ...`"""

from millrace import cli

if __name__ == "__main__":
    cli.main(parser=cli.build_area_parser("llm"))
