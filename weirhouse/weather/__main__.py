"""Entry point of ``python -m weirhouse.weather``."""

from weirhouse.weather.cli import main

if __name__ == "__main__":
    main()
