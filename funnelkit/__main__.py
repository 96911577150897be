"""Entry point for ``python -m funnelkit`` and for ``spark-submit``."""

from funnelkit.cli import main

if __name__ == "__main__":
    main()
