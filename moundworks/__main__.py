from moundworks.cli import main

main()
