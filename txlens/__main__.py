from txlens.cli import main

main()
