"""Entry point of `python -m forewatch`."""

from forewatch.cli import main

if __name__ == "__main__":
    main()
