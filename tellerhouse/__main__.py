from tellerhouse.cli import main

main()
