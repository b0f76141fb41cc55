from tillworks.cli import main

main()
