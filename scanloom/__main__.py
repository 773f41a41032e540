from scanloom.cli import main

main()
