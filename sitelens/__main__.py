"""``python -m sitelens ...`` runs the command-line entry points."""

from sitelens.cli import main

main()
